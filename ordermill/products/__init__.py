"""Transformations and analysis of the schemaless JSON product document on each order."""
