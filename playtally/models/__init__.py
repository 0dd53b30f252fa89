"""Listener and track models. Each scores only rows whose labels were not used to train it."""
