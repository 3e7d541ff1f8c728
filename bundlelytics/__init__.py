"""Retail product-bundle analytics as Spark DataFrame jobs."""
