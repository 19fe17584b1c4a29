"""Operators that prepare a text corpus for language-model training.

Unless documented otherwise, an operator returns one row per input row and preserves all input columns.
Added columns overwrite existing columns of the same name. Null text is treated as empty, and empty
input produces empty output.
"""
