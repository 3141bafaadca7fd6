"""Operators that prepare text for training language models: one module each, all DataFrame in, DataFrame out."""
