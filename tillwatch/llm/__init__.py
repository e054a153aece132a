"""Text preprocessing for language-model training: extraction, filtering, deduplication and packing.

Each operator takes a DataFrame with its required columns, usually `doc_id` and `text`. Unless documented otherwise:

- null text is treated as an empty string, and an empty DataFrame produces an empty result;
- each input row produces one output row, including duplicate rows and rows with null IDs;
- other columns pass through unchanged, except that output columns overwrite input columns of the same name.
"""
