"""Preparation of text corpora for model training.

Each module holds one operator over DataFrames and a ``run_*`` function that applies
it to a folder of tables. Unless a docstring says otherwise, extra columns of the input
are ignored or carried through, and an empty table gives an empty result.
"""
