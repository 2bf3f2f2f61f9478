"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (or web pages):
cleaning, scoring, deduplication, decontamination, sharding and packing.
``corpus_jobs`` applies them to a warehouse folder.
"""
