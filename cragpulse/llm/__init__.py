"""Preparation of text corpora for language-model training on Spark.

Each module holds one operator with a general interface: exact and near
duplicates, quality sampling, tokenisation, fingerprints, personal data,
secrets, language identification and sequence packing. ``queries`` applies
them to a folder of tables.
"""
