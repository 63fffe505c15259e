"""Extraction of tidy rows from sheets, and reports on the data that is not extracted."""
