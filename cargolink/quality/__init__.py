"""Data quality checks for the inputs and match results, and worklists for manual correction."""
