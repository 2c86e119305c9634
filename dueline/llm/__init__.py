"""Text corpus preparation for LLM training: extraction, filtering, deduplication, tokenization and packing."""
