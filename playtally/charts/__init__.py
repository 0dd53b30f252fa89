"""Rankings and dashboard tables for tracks, artists and genres."""
