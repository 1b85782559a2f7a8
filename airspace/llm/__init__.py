"""Preparing text corpora for language-model training.

Each module holds one operator with a general ``DataFrame -> DataFrame``
interface, and a job ``(spark, tables_folder)`` that applies it to the stored
tables.  Operators treat a null text as empty, ignore columns they were not
told about, and accept empty tables.
"""
