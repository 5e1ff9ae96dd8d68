"""Column expressions shared by the operators (time slots, numbers, HTML)."""
