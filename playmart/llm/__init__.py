"""Preparation of training text: filters, extraction, de-duplication, mixing, packing and search over document tables."""
