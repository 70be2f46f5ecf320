"""Batch jobs that write to a store. Each can be interrupted at any point and safely rerun."""
