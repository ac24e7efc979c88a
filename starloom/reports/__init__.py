"""Read-only rental, sales, customer and workforce reports, plus dashboard measures."""
