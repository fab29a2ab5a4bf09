"""Domain-free DataFrame operators the marketplace model is composed from."""
