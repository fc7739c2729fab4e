"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and packing.

Operators that add columns preserve all input rows and columns. An added column overwrites
an input column of the same name; no other column names are reserved.
"""
