"""Diagnostic queries over the input tables, each built on one basic operation.

They help debug shipments that look wrong, and demonstrate on full tables how each building block
of the jobs handles nulls, ties and duplicates.
"""
