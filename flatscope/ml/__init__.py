"""Price models built on Spark ML, and a versioned model store."""
