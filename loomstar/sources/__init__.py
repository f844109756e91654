"""Source adapters: reading the eight source tables and consolidating them into order records."""
