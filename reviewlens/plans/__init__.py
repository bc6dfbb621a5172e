"""End-to-end jobs: each reads a folder of tables and returns a result DataFrame."""
