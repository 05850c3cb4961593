"""Column expressions shared by the operators: parsing, time grids, addresses."""
