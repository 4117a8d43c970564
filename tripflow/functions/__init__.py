"""Column expressions shared by the operators: parsing, time, geometry, bands."""
