"""Text corpus preparation for language model training: filter, deduplicate, mix, pack, archive.

Operators take and return DataFrames. Documents have `doc_id` and `text` columns. Other columns
pass through unchanged, unless an operator overwrites one by adding a column of the same name.
"""
