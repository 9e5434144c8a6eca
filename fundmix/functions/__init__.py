"""Column expressions shared by the operators: amounts, months and labels."""
