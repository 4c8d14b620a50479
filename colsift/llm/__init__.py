"""Operators that prepare text corpora for training language models.

Each module holds one operator on general DataFrames; :mod:`colsift.llm.queries`
applies them to whole tables.
"""
