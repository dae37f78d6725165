"""Prepare text corpora for training language models: extract, filter, deduplicate, mix and tokenize.

Every operator takes and returns DataFrames. It reads only the columns listed in its docstring,
so additional columns may have any name. Nothing else in the library imports this subpackage.
"""
