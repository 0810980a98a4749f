"""Column expressions: strict parsers, exact rounding and fleet rules."""
