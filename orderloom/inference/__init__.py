"""Statistical tests for factors associated with low review scores."""
