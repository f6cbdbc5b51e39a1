"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame with `doc_id` and `text` and ignores other columns, so
extra columns of any name do no harm. `paywatch.llm.queries` applies each operator to the
stored tables.
"""
