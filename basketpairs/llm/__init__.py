"""Operators that prepare text for training language models.

Each module holds one operator with a general interface, and the
ready-to-run job over a folder of tables that applies it.
"""
