"""Readers and writers: dump lines, run tables, stored rank state, ranking files."""
