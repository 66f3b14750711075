"""Operators that prepare a text corpus for language model training.

No other part of the library imports this package. ``firmweave.llm.jobs`` runs each operator on a directory of tables.
"""
