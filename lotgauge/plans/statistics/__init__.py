"""Sketches, samples and fitted statistics of the estimation errors."""
