"""Preparation of language-model training text: identification, filtering,
deduplication, fingerprints, tokenisation and packing of document tables.

Each module holds one operator over a table of texts; ``queries`` applies them
to a folder of tables.
"""
