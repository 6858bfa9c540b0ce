"""Preparation of training text on Spark: cleaning, deduplication, scoring and mixing of a document table."""
