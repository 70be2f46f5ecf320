"""Tests for the library. ``TEST_DATA_DIR`` is the directory that contains the sample tables."""
