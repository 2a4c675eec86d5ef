"""End-to-end jobs: keyed tables, reports, report runs and the runnable job entry points."""
