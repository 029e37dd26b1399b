"""Text corpus preparation for LLM training: filtering, deduplication, search, tokenization and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Those that evaluate or
transform documents return one row per input row: the input columns followed by the result columns. A result column
overwrites an input column of the same name. Other input columns never affect an operator, regardless of their names.

A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
*Packed ids* are token ids encoded as little-endian unsigned 32-bit integers in a single binary value.

See ``README.md`` in this package for a description of each operator and how to run it.
"""
