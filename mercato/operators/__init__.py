"""DataFrame-to-DataFrame operators: staging, warehouse, reports, baskets, data quality and models."""
