"""Reading, validating, landing and exporting deliveries, and warehouse table storage."""
