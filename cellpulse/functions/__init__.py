"""Column expressions shared by the operators: parsing, quality rules,
health flags, time encodings and great-circle distance."""
