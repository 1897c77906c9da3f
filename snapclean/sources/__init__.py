"""Readers: stored tables, the raw zone and the paginated API."""
