"""Pure ``DataFrame -> DataFrame`` transformations.

Operators never read or write storage, so the same code runs on a batch
DataFrame and on a streaming one.
"""
