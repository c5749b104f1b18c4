"""Structured Streaming jobs that keep baskets, funnels and rules current."""
