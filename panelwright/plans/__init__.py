"""End-to-end jobs. Each reads a store, runs operators, writes tables and returns a report, and is safe to rerun."""
