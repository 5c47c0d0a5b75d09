"""Estimates from small mergeable sketches, for when an exact result would shuffle every sale."""
