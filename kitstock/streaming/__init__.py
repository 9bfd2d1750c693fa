"""Structured Streaming consumers that incrementally maintain stored tables as updates and files arrive."""
