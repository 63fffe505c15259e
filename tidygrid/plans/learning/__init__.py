"""ML jobs: name matching, generation mix clustering, sales forecasting, layout classification."""
