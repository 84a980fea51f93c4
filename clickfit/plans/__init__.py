"""Whole jobs over stored tables: loading, scoring, gradients, training and evaluation.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  ``training`` holds the training loop they share,
``table_training`` the path for models too large to broadcast, and
``reference_sql`` DuckDB statements of what many jobs return.
"""
