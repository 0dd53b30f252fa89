"""Genre and hour-of-day KPI tables, with their supporting detail and restatement tables."""
