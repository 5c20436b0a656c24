"""Column expressions: time parsing, labels, JSON typing, topics."""
