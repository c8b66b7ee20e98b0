"""Preparing training text at scale: language, duplicates, quality, mixing, packing, tokens and archives.

Each module holds one operator over DataFrames and, where it has one, the
query that applies it to a folder of tables. Nothing outside this package
imports it.
"""
