"""The analyses: each function takes the raw tables and returns a lazy DataFrame."""
