"""Column expressions and per-row numeric helpers shared by the operators."""
