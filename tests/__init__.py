"""Tests for the shelfline package."""
