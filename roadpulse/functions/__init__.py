"""Column expressions shared by operators: built-ins, and Arrow for parsing messages in batches."""
