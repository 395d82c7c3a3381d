"""Table storage: named SQL databases, atomically published tables and scratch directories."""
