"""Column expressions shared by the operators: keys, exact rounding, dates, keyed uniforms."""
