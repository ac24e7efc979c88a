"""Monthly sales and finance marts, and audits of their source data."""
