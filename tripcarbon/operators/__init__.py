"""DataFrame operators: columns, cleaning, enrichment, quality checks and reports."""
