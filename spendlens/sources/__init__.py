"""Readers and cleaners for the tables the jobs receive."""
