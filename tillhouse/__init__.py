"""Tillhouse: a PySpark retail lakehouse that builds reporting tables from POS exports and order API pages."""

__version__ = "0.1.0"
