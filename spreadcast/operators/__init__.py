"""DataFrame operators: statuses, numbering, curves, splits, searches, summaries."""
