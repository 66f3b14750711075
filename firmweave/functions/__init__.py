"""Column expressions for cleaning, validation and match keys. None of them triggers a shuffle."""
