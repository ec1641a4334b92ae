"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``jobs`` names them as
functions of ``(spark, root)`` over a folder of tables.  Nothing outside this
package imports it.
"""
