"""Single-series, per-series and cross-sectional models."""
