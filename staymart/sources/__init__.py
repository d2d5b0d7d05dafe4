"""Readers and writers at the edges of the jobs: tables, CSV files and text dumps."""
