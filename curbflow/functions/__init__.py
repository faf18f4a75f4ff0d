"""Column expressions for time, the zone grid, distances and pricing. Functions accept columns or column names."""
