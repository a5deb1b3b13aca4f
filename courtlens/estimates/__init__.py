"""Metrics from sketches and histograms, for when exact aggregation over all rows is too expensive."""
