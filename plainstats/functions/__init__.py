"""functions of plainstats."""
