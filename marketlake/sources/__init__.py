"""Readers of landed tables, vendor payloads and CSV files, and the CSV writers."""
