"""Readers and writers for the order-line, brand and team tables."""
