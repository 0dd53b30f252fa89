"""KPI, data-quality and audience jobs for a music service's play log, built on PySpark."""

__version__ = "0.1.0"
