"""Source data quality checks: profiles, gates, keys, text fields, files, deliveries and accounts."""
