import pytest

pytest.register_assert_rewrite("tests.support", "tests.one_by_one")
