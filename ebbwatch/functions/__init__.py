"""Column expressions. None of them reads data or depends on the session time zone."""
