"""Operators that prepare text corpora for training language models.

Each operator takes DataFrames and returns a DataFrame. Whole tables pass through Spark
only; what reaches the driver is bounded by a parameter. ``tiffin.llm.jobs`` holds the
runnable jobs over a folder of tables.
"""
