"""The checks, grouped by suite. Each check returns its offending rows as a DataFrame."""
