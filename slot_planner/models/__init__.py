"""Approximate statistics and predictive models for planning a drive's capacity."""
