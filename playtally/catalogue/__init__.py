"""Track catalogue lookups, change history, coverage gaps and conflicts."""
