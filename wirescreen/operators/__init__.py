"""DataFrame-to-DataFrame operators: validation, screening, enrichment, messages, analytics."""
