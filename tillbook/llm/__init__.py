"""Operators that prepare text for training language models, each one a Spark job over a table of texts."""
