"""DataFrame building blocks: cleaning, splitting, features, models and metrics."""
