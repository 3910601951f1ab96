"""Column expressions: number and date parsing, rounding, calendar labels, rates, validation rules and p-values."""
