"""Batch jobs over a directory of tables.

Every job is a function of ``(spark, source)`` that returns a DataFrame. A job that modifies tables
also takes a ``target`` directory, publishes all its output there atomically, and returns a report
of its changes. The target of one job can be the source of the next.
"""
