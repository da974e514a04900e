"""Operators for preparing language-model training data.

Each module holds one operator as functions over DataFrames; ``queries`` holds
one function of ``(spark, tables_dir)`` per operator, with the parameters used
in production.  Nothing outside this package imports it.
"""
