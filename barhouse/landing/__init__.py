"""Land API responses as JSON, load them into the typed raw table, and audit each step."""
