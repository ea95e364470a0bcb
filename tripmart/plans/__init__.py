"""Named queries: each reads a folder of tables and returns a DataFrame."""
