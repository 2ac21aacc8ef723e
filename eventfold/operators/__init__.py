"""Operators: ordered scans, as-of lookups, changelog folds, queues and intervals."""
