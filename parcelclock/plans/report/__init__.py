"""Lookups, joins and column definitions for the priority delivery report."""
