"""Whole runs over the warehouse: the batch load, its stages and reports on the star."""
