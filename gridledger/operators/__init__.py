"""DataFrame-to-DataFrame steps: filters, totals, merges, revisions, cleaning and report views."""
