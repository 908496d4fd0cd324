"""Preparing document collections for training language models.

Each module holds one operator with a general interface; ``queries`` applies
them to the ``documents`` table of a data folder. The rest of the library does
not import this subpackage.
"""
