"""Reusable DataFrame operators the checks are built from."""
