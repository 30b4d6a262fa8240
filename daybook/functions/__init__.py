"""Column expressions shared by the jobs: time zone, money, labels and text."""
