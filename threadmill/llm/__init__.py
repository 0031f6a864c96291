"""Operators that prepare a text corpus for training language models.

Nothing else in threadmill imports this package, so it can be left out of a deployment.
"""
