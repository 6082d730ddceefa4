"""DataFrame-to-DataFrame building blocks: sampling, encoding, metrics, grids, models."""
