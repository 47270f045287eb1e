"""Readers for the customer tables, raw CRM export lines and CSV files."""
