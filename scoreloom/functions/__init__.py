"""Column expressions for line parsing, time arithmetic and record formatting."""
