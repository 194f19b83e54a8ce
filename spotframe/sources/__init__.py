"""Readers and writers: input tables, the price store, exports and the bronze archive."""
