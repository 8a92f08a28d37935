"""Skew-resistant window functions, joins and ranking."""
