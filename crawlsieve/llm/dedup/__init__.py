"""Near-duplicate detection for texts and embeddings."""
