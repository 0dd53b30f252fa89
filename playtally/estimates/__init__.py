"""Metrics from sketches and pre-aggregates, for logs too large for distinct counts and sorts."""
