"""Preparation of text for language-model training: deduplication, cleaning, formatting and packing.

Every operator takes DataFrames and returns DataFrames; `queries` applies them
to a folder of tables. Nothing else in the library depends on this package.
"""
