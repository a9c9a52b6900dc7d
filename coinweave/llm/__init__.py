"""Operators that prepare web text for language-model training.

Each module holds one operator with its own interface, and the job that applies it to the tables
``documents``, ``pages``, ``benchmark`` and ``labels`` of a folder.
"""
