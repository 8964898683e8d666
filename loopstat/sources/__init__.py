"""Reading the input tables and publishing derived tables."""
