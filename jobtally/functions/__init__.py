"""Column expressions: UUID time codec, event-type rules and time buckets."""
