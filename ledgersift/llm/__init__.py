"""Prepare a text corpus for language model training: filter, deduplicate, scrub, tokenize and shard.

Operators take a DataFrame with a ``text`` column, plus ``doc_id`` where a row identifier is needed. Unless
documented otherwise, null text is treated as empty, each input row produces one output row (duplicates are
preserved), empty input produces empty output, and output columns overwrite input columns of the same name.
"""
