"""Operators that prepare a text corpus for language model training.

Every operator takes a DataFrame of documents with an integer `doc_id` and a string `text`, and follows this contract:

- The output has one row per input row, with all input columns plus the result columns. A result column overwrites
  an input column of the same name, as with `withColumn`; other columns may have any name.
- Null text has no words or lines, and remains null when text is rewritten. Nulls in other columns pass through.
- Text is processed in full, regardless of length.
- Rows with the same ID and text are treated as one document and get the same result. Rows that share only the ID
  are distinct documents. Where order matters, null IDs sort last.
- Empty input produces an empty result with the usual output schema.
"""
