"""Source readers and retry-safe table writers."""
