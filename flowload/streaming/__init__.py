"""Structured Streaming jobs: file drops picked up once, continuous change apply, latest row per key."""
