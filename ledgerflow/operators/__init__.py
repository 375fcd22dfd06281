"""Reusable DataFrame operators: ordered positions and keys, quality rules,
cleaning steps and record linkage."""
