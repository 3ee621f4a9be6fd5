"""Reading and writing tables and extracts."""
