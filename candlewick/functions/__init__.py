"""Column expressions: price levels, signal rules, text matching and date parsing."""
