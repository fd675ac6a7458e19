"""Cluster utilities: session setup, shared scratch storage and skew-resistant joins."""
