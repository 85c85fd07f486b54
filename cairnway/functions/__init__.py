"""Column expressions for coordinates, distances, spatial grids and CSV parsing."""
