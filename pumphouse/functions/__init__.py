"""Column expressions shared by the operators: exact arithmetic, dates and display formatting."""
