"""Test helpers for building small tables and comparing results."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
