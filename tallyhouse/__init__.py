"""Dimensional and fact modelling on Spark: cumulative tables, SCD history and activity models."""
