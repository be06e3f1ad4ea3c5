"""Domain-agnostic distributed operators: ranking, quantiles, sampling, grids and graphs."""
