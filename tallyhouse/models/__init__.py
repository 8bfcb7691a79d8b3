"""Warehouse table models, each defining a table spec, an operator and its input rows."""
