"""End-to-end jobs over the star schema."""
