"""Reusable column expressions: line fields, paths, tiers, URLs and tokens."""
