"""Warehouse reports and dashboard metrics.

Where possible, facts are pre-aggregated by the keys a report needs before joining dimensions,
so the large tables only go through a scan and a partial aggregation.
"""
