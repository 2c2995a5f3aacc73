"""Spark SQL expressions shared by the readers and operators."""
