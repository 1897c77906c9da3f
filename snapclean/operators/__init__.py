"""DataFrame-level steps built from the column rules in :mod:`snapclean.functions`."""
