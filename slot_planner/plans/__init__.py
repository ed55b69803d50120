"""Schedules that assign people to days, and the planning reports derived from them."""
