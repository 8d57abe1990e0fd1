"""Column expressions: text matching, numbers, timestamps, JSON and score formulas."""
