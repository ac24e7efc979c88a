"""Landing layer: copy source tables into document collections and check the resulting value conversions."""
