"""Operators that prepare text, web pages and vectors for language-model training.

Every operator takes a DataFrame and returns one.  Text operators read whole texts,
treat a null text as empty unless their docstring says otherwise, and leave columns
they do not name alone.  `jobs` applies each operator to the tables of a folder.
Nothing outside this package imports it.
"""
