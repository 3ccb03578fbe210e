"""Structured Streaming jobs: stateless unpacking with exactly-once appends,
watermarked window counts and per-page slow-page state."""
