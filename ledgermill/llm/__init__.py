"""Text preparation for language model training: filtering, deduplication, tokenisation, packing and search.

Operators take and return DataFrames, and ``queries`` applies each of them to a data directory. Unless documented
otherwise, a column added by an operator replaces any input column of the same name.
"""
