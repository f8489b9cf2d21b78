"""streaming of plainstats."""
