"""DataFrame -> DataFrame steps: dimensions, normalization, dedup, timelines and reports."""
