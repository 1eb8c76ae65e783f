"""Structured Streaming jobs for loading, monitoring and valuation."""
