"""Define, build and persist the rent star schema."""
