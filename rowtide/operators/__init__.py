"""DataFrame-to-DataFrame steps: state, preference, routing, enrichment, sessions, counts."""
