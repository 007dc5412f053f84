"""Source readers for typed tables, API responses and landed JSON files."""
