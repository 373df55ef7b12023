"""Whole jobs: loads into the warehouse and the entry points over a folder of tables."""
