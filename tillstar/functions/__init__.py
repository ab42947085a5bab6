"""Column expressions for money, the retail calendar and strict text parsing."""
