"""Column expressions: feature sets, risk factors and decisions."""
