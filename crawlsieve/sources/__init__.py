"""Readers and writers for the index, domain lists, CDX files, archives and stored tables."""
