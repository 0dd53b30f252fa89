"""Listener behaviour across consecutive plays: skips, track transitions and repeats."""
