"""Column expressions shared by the jobs: parsing, guarded ratios, scoring and densities."""
