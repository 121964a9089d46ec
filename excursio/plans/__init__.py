"""Marketplace models composed from the generic operators."""
