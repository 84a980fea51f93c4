"""Distributed operators over example, keyed and weights tables."""
