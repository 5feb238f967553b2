"""The warehouse layers, from raw tracks to the star schema."""
