"""Column expressions: title parsing, week rounding, rating validity, genre splitting."""
