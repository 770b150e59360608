"""Batch jobs. Each composes operators, writes its result to the given path, and returns that result."""
