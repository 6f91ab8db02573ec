"""Streaming and incremental jobs over the article feed and line deliveries."""
