"""Readers and writers: input tables, dump lines, text files, models, versions."""
