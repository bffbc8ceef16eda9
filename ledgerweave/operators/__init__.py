"""DataFrame-to-DataFrame jobs: contracts, ingestion, normalisation, ledgers, matching, marts,
quality checks and analytics."""
