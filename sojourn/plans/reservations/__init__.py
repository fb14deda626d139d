"""Maintenance, audits, reports and export of the curated reservations."""
