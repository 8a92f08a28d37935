"""Operators that prepare a text corpus for training language models.

Documents are rows with `doc_id` and `text`; vectors are rows with `vec_id` and `embedding`.
Operators that return their input rows pass all other columns through, overwriting any that share
a name with an output column. Nothing else in the library imports this package.
"""
