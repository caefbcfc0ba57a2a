"""Reusable DataFrame operators: load rules, grouping helpers, sketches."""
