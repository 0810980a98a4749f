"""DataFrame-to-DataFrame steps: deduplication, cleaning, reports, window KPIs."""
