"""DataFrame-to-DataFrame steps of the trip model: staging, enrichment,
reports, filters, stored requests, data checks, monitors and sketches."""
