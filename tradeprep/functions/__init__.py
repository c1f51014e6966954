"""Column expressions shared by the jobs: dates, numbers and labels."""
