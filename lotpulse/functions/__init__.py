"""Column expressions for timestamps, values, display labels and JSON inspection."""
