"""Corpus preparation for language-model training: scoring, cleaning, de-duplicating, mixing and sharding text.

Each module holds one operator on DataFrames; ``queries`` applies them to a folder of corpus tables.
"""
