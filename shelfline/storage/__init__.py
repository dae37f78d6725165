"""Storage utilities for versioned output folders and shared scratch space."""
