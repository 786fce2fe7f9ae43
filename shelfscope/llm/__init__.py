"""Operators that prepare large text collections for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies them to the ``documents``, ``pages`` and ``conversations`` tables
of a folder. Nothing outside this package imports it.
"""
