"""Operators that prepare text for training language models, and the queries built on them."""
