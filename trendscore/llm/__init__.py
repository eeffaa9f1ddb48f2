"""Training data preparation for language models: extraction, filtering, deduplication, tokenization and packing.

Unless documented otherwise, an operator returns one row per input row, including duplicates, with its result
columns appended. An input column with the same name as a result column is replaced; all others pass through.
An empty input produces an empty result with the same columns.
"""
