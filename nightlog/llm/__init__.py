"""Operators that prepare a text corpus for language-model training.

Every operator takes DataFrames of documents and returns DataFrames; ``queries`` holds
the jobs that apply them to whole tables.
"""
