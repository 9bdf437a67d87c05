"""Preparation of text collections for language-model training.

Each module is one operator over Spark DataFrames; ``queries`` applies them
to the tables of a folder.
"""
