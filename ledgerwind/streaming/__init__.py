"""Structured Streaming consumers that can be stopped at any point and resumed."""
