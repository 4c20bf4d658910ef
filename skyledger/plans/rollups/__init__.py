"""Exact and approximate rollups for dashboards."""
