"""Readers and writers: exports, CSV with JSON cells, stored tables, prediction files."""
