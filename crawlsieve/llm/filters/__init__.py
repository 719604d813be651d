"""Model-based filters for URLs and toxic text."""
