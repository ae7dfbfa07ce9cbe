"""Column expressions shared by the jobs: addresses, networks, escaped fields, prices and dates."""
