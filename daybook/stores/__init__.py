"""Storage backends: daily partitions and warehouse, database and versioned tables."""
