"""Operators that prepare text for training language models: filters, near copies, mixing, tokens."""
