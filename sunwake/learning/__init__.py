"""Flare classifiers and solar-wind regimes."""
