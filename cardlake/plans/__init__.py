"""The jobs: loads, console queries, dashboard aggregates, quality checks and analytics."""
