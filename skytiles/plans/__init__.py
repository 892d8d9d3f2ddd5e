"""Multi-step jobs: layouts and split rounds, the partitioned write, ingest, result folders."""
