"""Column expressions: JSON decoding, quantities, prices, ids, times, vocabularies.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the row path.
"""
