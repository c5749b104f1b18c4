"""Readers and writers: line-item CSV, result tables and the summary document."""
