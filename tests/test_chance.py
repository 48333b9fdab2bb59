"""Chances of hits against exact fractions, and the laws of adjusted p-values."""

from __future__ import annotations

from fractions import Fraction
from math import comb

import numpy as np
import pytest

from calibra.functions.chance import at_least


def test_equal_to_exact_fractions():
    cases = [(n, k, d, x) for n in (1, 2, 7, 12) for k in range(n + 1) for d in range(1, n + 1)
             for x in range(max(0, d + k - n), min(d, k) + 1)]
    cases += [(3000, 1500, 1500, x) for x in (0, 2, 600, 749, 750, 751, 900, 1100)] + [(5000, 40, 300, 30), (5000, 4990, 300, 291)]
    got = at_least(*np.array(cases).T)
    for (n, k, d, x), p in zip(cases, got):
        want = Fraction(sum(comb(k, i) * comb(n - k, d - i) for i in range(x, min(d, k) + 1)), comb(n, d))
        assert p == pytest.approx(float(want), rel=1e-8, abs=1e-300)
