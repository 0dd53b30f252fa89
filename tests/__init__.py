"""Tests for the playtally package."""

import pytest

pytest.register_assert_rewrite("tests.support")
