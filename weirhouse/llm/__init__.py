"""Prepare a corpus for LLM training: filtering, deduplication, tokenization and archiving.

All operators follow the same conventions. Null text is treated as an empty string. IDs are only
passed through, so they may be null or duplicated. Columns that an operator does not read pass
through unchanged, unless an output column of the same name replaces them. Empty input produces
empty output. Reused intermediate results are materialized in the cluster's shared directory.
"""
