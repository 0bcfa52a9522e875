"""Column expressions shared by the jobs: calendar rounding, text parsing, validation."""
