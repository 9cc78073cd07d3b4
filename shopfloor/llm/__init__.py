"""Preparation of text corpora for training language models.

Each module holds one operator that takes DataFrames and returns DataFrames, with the
names of its id and text columns as parameters. Other columns of the input never clash
with the operator's own: an operator selects what it needs and says what it returns.
"""
