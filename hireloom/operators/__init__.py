"""Generic, table-agnostic DataFrame operators that take keys and constraints as arguments."""
