"""Column expressions shared by the operators: dates, labels, money and pricing."""
