"""DataFrame -> DataFrame steps: normalisation, month selection, legs, checks, aggregates."""
