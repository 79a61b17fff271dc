"""Quantitative analytics: rolling models, factor models, co-movement, options and risk."""
