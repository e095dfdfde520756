"""Measures and datasets for the visuals on the sales, product and region dashboards.

All inputs are gold tables, either read from the data lake or built lazily by ``SalesModel``.
"""
