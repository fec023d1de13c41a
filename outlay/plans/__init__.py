"""Jobs that read the input tables, run the operators and write result tables."""
