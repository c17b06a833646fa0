"""Operators that prepare text for training language models.

Every operator takes DataFrames and column names; :mod:`metafold.llm.jobs`
applies them to the tables ``documents``, ``benchmark``, ``labels``, ``pages``
and ``embeddings`` of a data folder.
"""
