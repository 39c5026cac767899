"""Column expressions for dates, reporting periods and songs."""
