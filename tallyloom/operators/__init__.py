"""Reusable DataFrame operators that handle data skew."""
