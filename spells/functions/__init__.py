"""Column expressions: text parsing, month ranges and episode rules."""
