"""DataFrame-to-DataFrame steps: bars, indicators, returns, buckets, curves, ingest, model, serving."""
