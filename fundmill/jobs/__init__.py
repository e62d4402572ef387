"""Runnable jobs. Each applies transformations from `fundmill.plans`, then writes and returns the result."""
