"""Storage layer: Parquet tables, published result sets and shared scratch space."""
