"""Build language model training data from archived pages.

Nothing outside this subpackage depends on it.
"""
