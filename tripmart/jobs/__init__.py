"""Writing jobs: ingest, mart builds, monitoring and incremental upserts."""
