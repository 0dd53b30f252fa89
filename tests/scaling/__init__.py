"""Tests that partitioning keeps the data per task bounded as tables grow."""
