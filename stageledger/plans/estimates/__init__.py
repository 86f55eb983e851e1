"""Approximate queries based on sketches and samples, for when exact results are too expensive."""
