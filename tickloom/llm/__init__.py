"""Operators that prepare a text corpus for training a language model. Nothing else in tickloom imports them.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Unless an operator documents otherwise:

- There is one output row per input row. Null ids are preserved, and duplicate rows or rows that share an id each get
  the result for their own text.
- Null text is treated as empty. Text is never truncated.
- Other columns are ignored regardless of name, and functions that filter or rewrite a corpus pass them through.
- An empty corpus produces an empty result with the usual schema.
"""
