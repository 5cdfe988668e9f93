"""Reusable DataFrame operators for loads, checks and reports."""
