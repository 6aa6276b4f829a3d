"""Column expressions for parsing and normalizing values such as ids, prices, labels and timestamps."""
