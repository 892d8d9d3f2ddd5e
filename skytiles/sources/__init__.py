"""Catalog inputs: declared schemas, landing-line validation and typed loading, saved manifests."""
