"""Preparing text corpora for language-model training.

Filtering, deduplication, decontamination, redaction, formatting and packing
of documents, plus web archives, page text and vector search. Operators take
and return DataFrames; ``jobs`` binds them to a folder of tables.
"""
