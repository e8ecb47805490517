"""DataFrame-to-DataFrame operators: enrichment, aggregation, quality, readings logic."""
