"""Column expressions: symbol and option-type cleaning, time parsing, safe correlation, probit."""
