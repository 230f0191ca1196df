"""Repeated training runs that compare algorithms, seeds, ranks and iteration counts."""
