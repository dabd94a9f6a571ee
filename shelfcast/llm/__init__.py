"""Preparation of training text: filters, deduplication, encoding, packing and search."""
