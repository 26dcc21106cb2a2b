"""DataFrame operators: cleaning, profiling, group features, encoders, splits, repair."""
