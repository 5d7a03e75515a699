"""Operators that turn a raw text corpus into training data for a language model.

The jobs are in ``modelyard.llm.jobs``. Nothing is imported here because executors also load this package.
"""
