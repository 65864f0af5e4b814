"""Operators that prepare text corpora for training language models.

Each module holds one operator: filters that learn from labelled documents,
exact and near duplicate removal, personal data and licence scans, sharding,
source mixing, sampled tokenization, and nearest-neighbour search.
``queries`` binds them to a folder of tables.
"""
