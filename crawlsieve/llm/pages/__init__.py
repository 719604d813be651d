"""WARC storage and main text extraction for web pages."""
