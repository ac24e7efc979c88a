"""Statistical models for sales, rentals and customers.

Each model is fitted from aggregates that Spark computes in one or two passes, rather than by iterating over the rows.
"""
