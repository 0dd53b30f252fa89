"""Audience analytics: listener profiles, activity over time, retention and sessions."""
