"""Brute-force reference implementations, test data and comparison helpers."""
