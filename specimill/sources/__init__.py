"""Readers and writers for source tables, staged files, archives, the store and the index.

Existing data is never overwritten or deleted here. New data is written to new directories.
"""
