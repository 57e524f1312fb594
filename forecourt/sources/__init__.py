"""Readers and writers: input tables, card files, the lake, the warehouse and versioned tables."""
