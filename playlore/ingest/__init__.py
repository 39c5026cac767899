"""Fetching, validating, auditing and compacting plays."""
