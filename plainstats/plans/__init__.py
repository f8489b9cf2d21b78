"""plans of plainstats."""
