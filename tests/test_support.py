import math

import pytest

from tests.support import assert_same_rows


def test_assert_same_rows_ignores_order_and_allows_float_tolerance():
    actual = [{"id": 1, "x": math.nan}, {"id": None, "x": 0.1 + 0.2}]
    assert_same_rows(actual, [{"id": None, "x": 0.3}, {"id": 1, "x": math.nan}])


@pytest.mark.parametrize(
    "other",
    [[], [{"x": 1.001}], [{"x": 1}], [{"x": None}], [{"y": 1.0}], [{"x": 1.0}] * 2],
)
def test_assert_same_rows_raises_on_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"x": 1.0}], other)
