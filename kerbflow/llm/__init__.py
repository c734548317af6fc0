"""Text corpus preprocessing for language model training.

Operators take DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Texts are never truncated. A task processes a few megabytes of text at a time, or one longer text.
- ``doc_id`` may be null or duplicated. Every input row gets its own result.
- Other columns are never read. Added columns overwrite existing columns of the same name.
"""
