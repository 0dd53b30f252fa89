"""Data sinks: files, partitioned tables, the warehouse and published runs."""
