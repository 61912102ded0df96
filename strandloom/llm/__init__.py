"""Operators that prepare text corpora for language model training: filtering, deduplication, tokenization, packing.

Most take a DataFrame of documents with a long `doc_id` and a string `text`, and return it with additional columns.
Unless documented otherwise, all operators follow these conventions:

- Each input row produces one output row, so duplicate rows are preserved and empty input produces empty output.
- Null text is treated as an empty string. Texts are processed whole, so each must fit in a single task's memory.
- Other columns pass through unchanged, including nulls. A column with the same name as an output column is overwritten.

Nothing else in the library imports this subpackage.
"""
