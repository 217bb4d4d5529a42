"""Products, categories, datasheets, prices, stock and promotion rules."""
