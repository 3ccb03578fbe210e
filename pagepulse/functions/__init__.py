"""Column expressions: message envelopes, JSON values and their coercion."""
