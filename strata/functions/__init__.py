"""Column expressions: casts, time, arrays and text normalisation (see `columns`)."""
