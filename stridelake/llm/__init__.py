"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame (or writes a table and
reads it back); :mod:`stridelake.llm.queries` applies them to a corpus folder.
Nothing else in the library depends on this subpackage.
"""
