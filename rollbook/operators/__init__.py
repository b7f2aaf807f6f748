"""Generic DataFrame operators, independent of the academic schema."""
