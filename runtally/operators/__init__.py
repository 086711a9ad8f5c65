"""DataFrame-to-DataFrame operators: series increments, seeds, reports, approximate aggregates, models."""
