"""Queries and jobs as functions of (spark, root): tables, reports, quality, loads, models, refreshes."""
