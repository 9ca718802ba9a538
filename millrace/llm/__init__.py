"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless documented otherwise:

- Reports have one row per input row, so duplicate rows are reported once per occurrence.
- Null text is treated as an empty string, and an empty input produces an empty result.
- Texts are processed in full, regardless of length.
- Other columns are ignored, regardless of name. Functions that return documents pass those columns through, except
  that an added column replaces an existing one with the same name.

Nothing else in the library imports this package.
"""
