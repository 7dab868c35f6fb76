"""Preparing text corpora for language-model training.

Each module is one operator over a table of documents: deduplication,
near-duplicate grouping, decontamination, quality classifiers, source
mixing, archives and token files. Nothing outside this package imports it.
"""
