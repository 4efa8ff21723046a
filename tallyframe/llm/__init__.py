"""Text corpus preparation for language-model training: filtering, deduplication and packing.

Operators take documents as a DataFrame with an integer `doc_id` and a `text` column. Unless
documented otherwise:

- An operator returns one row per input row, so empty input produces empty output.
- Null text is treated as empty. Texts are never truncated.
- Ids may be null or non-unique. Each row is a document, so a repeated row counts as a duplicate.
- Other columns pass through, and an output column overwrites an input column of the same name.
"""
