"""Raw tables, export files held as lines, and the loads that land them."""
