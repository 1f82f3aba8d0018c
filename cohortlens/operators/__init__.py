"""DataFrame operators: profiling, quality checks, cleaning, labelling, periods, tabulation, inference."""
