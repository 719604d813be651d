"""Spark MLlib models trained on crawl history and page text."""
