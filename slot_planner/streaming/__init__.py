"""Streaming jobs that keep stored tables up to date.

Each job owns one directory containing its tables and streaming checkpoint. Restarting a job on the
same directory resumes where it stopped. The sources have no bound on lateness, so no job uses a
watermark: late rows are always included, and redelivered rows are counted only once.
"""
