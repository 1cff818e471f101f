"""Column expressions for splitting text, parsing fields and deriving calendar periods."""
