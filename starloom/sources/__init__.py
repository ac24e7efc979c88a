"""Data sources and sinks: extracts, live databases, document collections and table stores."""
