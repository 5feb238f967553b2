"""Test suite for trackwarden."""

import pytest

pytest.register_assert_rewrite("tests.support")
