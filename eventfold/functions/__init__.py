"""Column expressions for the game rules."""
