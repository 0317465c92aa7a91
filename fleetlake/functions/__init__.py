"""Column expressions and distributed numbering helpers shared by the operators."""
