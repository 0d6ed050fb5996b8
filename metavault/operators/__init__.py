"""DataFrame operators: filters, enrichment joins, bag reconciliation and attempt-log summaries."""
