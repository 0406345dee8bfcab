"""Column expressions: strict JSON decoding, zone-free time arithmetic, exact ratios, text."""
