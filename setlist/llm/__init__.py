"""Text-corpus operations: filtering, deduplication, formatting and tokenising."""
