"""Column expressions shared by the jobs: money, dates, business rules, statistics and number formats."""
