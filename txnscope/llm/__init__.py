"""Operators that prepare training corpora: scoring, cleaning, matching and mixing of documents."""
