"""Preparation of language-model training data: text, pages, vectors and chats.

Each module holds one operator that works on any DataFrame with the columns its
docstring names. ``jobs`` applies the operators to whole source tables.
"""
