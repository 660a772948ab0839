"""Storage layer: input files, warehouse tables and scratch space."""
