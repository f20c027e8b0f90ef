"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns a DataFrame with one row per
input row unless its docstring says otherwise. ``payledger.llm.jobs`` applies
them to stored tables.
"""
