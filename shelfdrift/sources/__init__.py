"""Input table readers and fault-tolerant output storage."""
