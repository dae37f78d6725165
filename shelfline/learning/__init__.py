"""Machine learning models that predict missing catalog values."""
