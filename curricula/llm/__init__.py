"""Operators that prepare text, vectors and web pages for language-model training.

Nothing outside this subpackage imports it.  ``jobs`` holds the ready-made
queries over stored tables; the other modules hold one operator each.
"""
