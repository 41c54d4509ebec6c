"""DataFrame operators: filters and projections, aggregates, exact quantiles, bounded
top-n, samples, profiles, distribution tables, correlation, duplicates, classifier."""
