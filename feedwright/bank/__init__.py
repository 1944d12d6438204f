"""Bank-specific feeds and the analytics built on them. The ingestion engine itself is feed-agnostic."""
