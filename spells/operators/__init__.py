"""DataFrame-to-DataFrame operators: cleaning, daily reduction, runs and
episodes, reports, quality checks and statistics."""
