"""DataFrame operators: panel cleaning, features, registry, scoring, forecasting, training."""
