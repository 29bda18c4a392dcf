"""Incrementally maintained tables whose update cost scales with the batch size."""
