"""Three star schemas over the rental source: store revenue, film rentals, and actors by category."""
