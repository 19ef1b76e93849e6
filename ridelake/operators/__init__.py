"""DataFrame operators: cleaning, sampling, quantiles, profiling, windows,
joins and positions, models and document extraction."""
