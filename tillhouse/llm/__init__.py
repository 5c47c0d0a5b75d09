"""Operators that prepare text for training language models. No other package imports this one."""
