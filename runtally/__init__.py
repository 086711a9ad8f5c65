"""Incremental analytics on cumulative counter series, written for Spark.

Raw tables hold one running total per series (country, region) and day.
The package flattens landed JSON feed documents into such tables, loads only
rows newer than a stored high-water mark, joins the case and death series,
turns running totals into daily increments that stay correct across batches
and retries, and reports latest-day, monthly and date-range figures.
"""
