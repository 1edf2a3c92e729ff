"""Create and load the orders table, applying defaults, surrogate keys and constraints."""
