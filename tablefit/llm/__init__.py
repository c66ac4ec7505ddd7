"""Preparing text, pages, vectors and conversations for training language models.

Each module holds one operator with a general interface, and the job that
applies it to a whole table. Nothing else in the library imports this package.
"""
