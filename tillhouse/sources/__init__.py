"""Readers for source system data, and access to data lake directories and tables."""
