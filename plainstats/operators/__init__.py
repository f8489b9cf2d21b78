"""operators of plainstats."""
