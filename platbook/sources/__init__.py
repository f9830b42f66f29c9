"""Readers for vendor deliveries (layouts, archives, text files) and user inputs (tables, ZIP code lists)."""
