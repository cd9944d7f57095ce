"""mercato: a PySpark warehouse for an online marketplace (raw, staging, star schema, reports)."""
