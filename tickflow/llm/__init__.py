"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames.  Text work runs inside tasks on
Arrow batches as numpy arrays over UTF-8 bytes; Spark partitions, shuffles,
joins and aggregates the results.
"""
