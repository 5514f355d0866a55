"""Reusable relational building blocks: deduplication, ranking and joins."""
