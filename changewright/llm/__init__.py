"""Text preprocessing for language model training.

Most operators take a documents table with an integer `doc_id` and a `text` column; dialogue
operators take the table described in `conversations`. Unless documented otherwise, they all handle
edge cases the same way:

- Null text is treated as empty. Invalid UTF-8 bytes are decoded as U+FFFD.
- `doc_id` is only passed through, so it may be null or duplicated. Each row counts separately.
- A text is always processed whole. Task memory scales with the longest text, not the row count.
- Other columns may have any name. Filters pass them through, and reports omit them.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this subpackage.
"""
