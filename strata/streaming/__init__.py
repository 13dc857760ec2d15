"""File-stream loads of the monthly trip files (Structured Streaming)."""
