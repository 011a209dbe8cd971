"""Operators that prepare text corpora for training: deduplication, filtering, mixing and tokenization.

Every operator takes a DataFrame and returns one. Unless its docstring says otherwise, all input columns pass
through, and an output column replaces an input column of the same name.
"""
