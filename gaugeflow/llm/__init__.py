"""Operators that prepare text, page and embedding tables for language-model training.

Each module holds one operator that works on any DataFrame with the named columns;
``queries`` applies them to the tables of a data folder.  ``storage``, ``order``,
``components`` and ``rolling`` are helpers shared by the operators.
"""
