"""Text preprocessing for language-model training: filtering, deduplication, tokenization, packing and web archives.

Operators read only their documented input columns and return only their own output columns, so extra columns never
cause name collisions. Unless documented otherwise, null text is treated as empty, words are delimited by ASCII
whitespace, and empty input produces empty output. Nothing else in the library imports this package.
"""
