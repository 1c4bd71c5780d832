"""Readers and writers: line tables, text files, typed tables and external databases."""
