"""Operations for preparing training text: archives, filters, duplicates, mixing, tokens.

Every module works on DataFrames and can be used on its own. Functions that run
inside tasks are shipped by value, so executors need PySpark and NumPy only.
"""
