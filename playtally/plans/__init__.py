"""End-to-end pipelines that read, stage and validate the sources, then publish KPIs."""
