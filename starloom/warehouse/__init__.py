"""The warehouse: a snowflake schema of conformed dimensions shared by the three source systems, and their facts."""
