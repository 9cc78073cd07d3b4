"""Reusable relational building blocks: ranking, first-per-key, audits, typing, layout."""
