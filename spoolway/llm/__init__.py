"""Operators that prepare text, conversations and embeddings for training language models.

The rest of the library does not depend on this subpackage. See the README in this folder.
"""
