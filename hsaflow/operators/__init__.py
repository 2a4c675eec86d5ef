"""DataFrame operators: joins, aggregates, ranking, deduplication, cadence and sketches."""
