"""Batch jobs that write tables or files to an output directory."""
