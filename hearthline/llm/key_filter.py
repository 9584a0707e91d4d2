"""Bloom filter used by corpus operators for lookups in tables too large to broadcast."""

from hearthline.operators.key_filter import KeyFilter

__all__ = ["KeyFilter"]
