"""sources of plainstats."""
