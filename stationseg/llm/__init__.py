"""Preparation of text, page and vector collections for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
them to whole tables of a data folder. Nothing outside this package imports it.
"""
