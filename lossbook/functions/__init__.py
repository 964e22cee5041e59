"""Credit-risk formulas as column expressions."""
