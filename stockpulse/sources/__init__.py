"""Reading staging extracts and storing warehouse tables."""
