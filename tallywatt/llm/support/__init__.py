"""Shared utilities for the corpus operators: array and text helpers for tasks, and shuffle primitives."""
