"""Column expressions shared by the jobs: text clean-up, item keys, prices, days."""
