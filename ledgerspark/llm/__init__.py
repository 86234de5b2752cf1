"""Large text corpora: deduplication, filtering, scans and tokens."""
