"""Schemas, readers, feed typing and writers for the order-line tables."""
