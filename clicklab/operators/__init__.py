"""Relational operators over DataFrames; each returns a lazy DataFrame."""
