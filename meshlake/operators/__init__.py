"""DataFrame-to-DataFrame operators, grouped by the pipeline they belong to."""
