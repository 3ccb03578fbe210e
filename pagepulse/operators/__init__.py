"""DataFrame -> DataFrame operators: unpacking, filters, windows, patterns, fields."""
