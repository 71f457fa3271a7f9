"""Readers and writers: input tables, pages, decklist files, sheet exports and result tables."""
