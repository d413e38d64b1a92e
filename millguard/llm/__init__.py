"""Preparing text corpora for training language models: duplicate removal,
language identification, source mixing, chat formatting, packing and filters.

Every operator takes and returns DataFrames. Intermediate tables go to the
shared folder of ``spark.checkpoint.dir``. Nothing outside this package uses it.
"""
