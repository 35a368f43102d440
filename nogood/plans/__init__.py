"""Iterative jobs (level-by-level enumeration) and end-to-end runs."""
