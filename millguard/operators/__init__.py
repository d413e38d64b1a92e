"""DataFrame -> DataFrame operators: features, sampling, metrics, scoring, explanations."""
