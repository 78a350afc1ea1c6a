"""Approximate aggregations using bounded-size sketches, for metrics that are costly to compute exactly."""
