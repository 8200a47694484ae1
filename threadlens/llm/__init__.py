"""Operators and queries for preparing language-model training text.

Each operator takes and returns DataFrames and works on whole tables and whole
texts. ``queries`` applies them to a folder of tables.
"""
