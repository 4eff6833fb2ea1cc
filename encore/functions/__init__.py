"""Column-level helpers: text keys, similarity, vectors, formatting, time."""
