"""Operators that prepare text for training language models.

Each module holds one operator with its own interface; ``jobs`` applies them to
the ``documents`` and ``embeddings`` tables of a folder. Nothing outside this
package imports it.
"""
