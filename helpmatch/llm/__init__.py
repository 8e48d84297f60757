"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator with a general interface, and the job that
applies it to a folder of tables.
"""
