"""Column expressions for string parsing, exact money arithmetic, calendar keys and display labels."""
