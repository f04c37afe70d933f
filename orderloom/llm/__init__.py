"""Text preprocessing for LLMs: filtering, deduplication, search, tokenization and archives."""
