"""Reading, validating and storing the warehouse tables."""
