"""Preparation of text corpora for language-model training.

Each module holds one operator over Spark DataFrames: near-duplicate search,
quality rules, line deduplication, source mixing, personal-data and secret
scans, tokenisation, language-model scoring, main-text extraction and
nearest-neighbour search.  ``queries`` applies each to its whole table.
"""
