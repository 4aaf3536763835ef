"""DataFrame-to-DataFrame transforms: funnel aggregates, joins, quality checks and reports."""
