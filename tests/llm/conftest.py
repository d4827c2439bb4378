"""Helpers of the tests of text operators. All texts in these tests are made up."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def words():
    """A function that makes n random words from a seed."""
    def make(n: int, seed: int) -> list[str]:
        rng = random.Random(seed)
        return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n)]
    return make
