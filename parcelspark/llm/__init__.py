"""Operators that prepare training text for language models.

Every module holds one operator over DataFrames; ``queries`` applies them to
the stored tables. Nothing else in the library imports this package.
"""
