"""Reusable Spark operators: ranking, histograms, splits, effects, smoothing, clustering."""
