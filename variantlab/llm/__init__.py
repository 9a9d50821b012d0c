"""Preparation of training text: counting, deduplication, filtering, mixing."""
