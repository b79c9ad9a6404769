"""Column-expression building blocks: dates, bands, exact rounding, status."""
