"""Readers and checks for order-line inputs: CSV exports and tables."""
