"""Reusable DataFrame operators: series, aggregates, versions and graph walks."""
