"""Warehouse models as plain DataFrame transformations: staging, intermediate and the two marts.

From staging onward, columns use the Portuguese names expected by the dashboards.
"""
