"""Roster preparation before planning: validation, personnel changes and deduplication."""
