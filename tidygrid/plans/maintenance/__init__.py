"""Warehouse maintenance: backup and restore, repair, and publishing to a database."""
