"""Operators that prepare training text: filtering, de-duplication, search and packing."""
