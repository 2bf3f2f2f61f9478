"""Incremental jobs over dump lines as they are loaded.

The ``wiki_dump`` table is read as a Structured Streaming file source; each
job keeps its progress in a checkpoint folder, so a stopped job resumes where
it stopped without losing or repeating lines.
"""
