"""DataFrame operators: rankings, histograms, smoothing, splits, the effect model, metrics."""
