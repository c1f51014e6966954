"""Jobs that build and maintain the warehouse tables: loads, stages, rebuilds and period extensions."""
