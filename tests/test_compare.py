"""The comparison helper itself: equal bags pass, any real difference is reported."""

from __future__ import annotations

from decimal import Decimal

from tests.compare import diff


def test_equal_bags_pass():
    assert diff([(1, "a", 0.1 + 0.2), (1, "a", 5.0)], [(1, "a", 5.0), (1, "a", 0.3)]) == ""
    assert diff([(Decimal("1.50"),)], [(Decimal("1.5"),)]) == ""


def test_differences_are_reported():
    assert diff([(1, 1.0)], [(1, 1.0001)])
    assert diff([(1, "a")], [(1, "a"), (1, "a")])
    assert diff([(1, None)], [(1, 0.0)])
    assert diff([(Decimal("1.5"),)], [(Decimal("1.6"),)])
