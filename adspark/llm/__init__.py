"""Preparation of text corpora for language-model training, as Spark jobs over a `documents` table.

Every operator takes a DataFrame with an id and a text column, ignores other
columns, and spreads its work over Spark tasks; Python code inside tasks works
on Arrow batches.  Null texts count as empty unless an operator says otherwise.
"""
