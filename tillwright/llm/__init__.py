"""Preparation of text for language-model training: filtering, deduplication, tagging, formatting and packing."""
