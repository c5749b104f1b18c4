"""Composed jobs that read tables from a data folder and run whole analyses."""
