"""Data sources and sinks: input directories, landed responses, stored tables and exports."""
