"""Reusable DataFrame operators: projections, joins, overlays, aggregates, ordering and validation."""
