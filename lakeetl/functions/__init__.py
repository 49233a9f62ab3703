"""Column expressions: coercions, dates, names, URL decoding, and struct flattening."""
