"""Column expressions for the payroll export text dialect."""
