"""DataFrame operators: cleaning, spatial join, aggregation, statistics, checks."""
