"""Text corpus preprocessing for language model training.

Each module provides one operator or shared helpers. Nothing else in the library depends on
this subpackage.
"""
