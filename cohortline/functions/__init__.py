"""Column expressions for parsing cells and delimited lines, BMI, ratios and seeded random values."""
