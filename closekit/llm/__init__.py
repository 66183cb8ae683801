"""Operators that prepare a text corpus, its pages and its vectors for training.

Each module holds one operator with its own interface; `queries` applies them
to a folder of tables with production parameters. Nothing else in the library
imports this subpackage.
"""
