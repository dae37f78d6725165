"""Read-only reports that explain and validate job results."""
