"""DataFrame -> DataFrame operators: cleaning, quality rules, analytics, merge and marks."""
