"""Lazy DataFrame-to-DataFrame operators that work with any keys and column names."""
