"""Reading the captured inputs and stored warehouse tables."""
