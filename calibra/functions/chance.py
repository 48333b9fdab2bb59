"""Probabilities of counts under random drawing."""

from __future__ import annotations

from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_lgamma = np.vectorize(lgamma, otypes=[float])


def _log_choose(n: np.ndarray, k: np.ndarray) -> np.ndarray:
    return _lgamma(n + 1.0) - _lgamma(k + 1.0) - _lgamma(n - k + 1.0)


def at_least(total: np.ndarray, marked: np.ndarray, drawn: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Probability that ``drawn`` of ``total`` items, taken without replacement, hold ``hits`` or more of the ``marked``.

    The tail on the far side of the mean is summed, outwards from its largest term, so that
    neither tiny nor nearly certain probabilities lose their digits.
    """
    total, marked, drawn, hits = (np.asarray(x, float) for x in (total, marked, drawn, hits))
    least, most = np.maximum(0, drawn + marked - total), np.minimum(drawn, marked)
    upper = hits > drawn * marked / np.maximum(total, 1)
    k = np.clip(np.where(upper, hits, hits - 1), least, most)
    term = np.exp(_log_choose(marked, k) + _log_choose(total - marked, drawn - k) - _log_choose(total, drawn))
    term[(hits <= least) | (hits > most)] = 0
    tail = term.copy()
    while (term > tail * 1e-18).any():
        more = (marked - k) * (drawn - k) / ((k + 1) * np.maximum(total - marked - drawn + k + 1, 1))
        less = k * np.maximum(total - marked - drawn + k, 0) / ((marked - k + 1) * (drawn - k + 1))
        term = term * np.where(upper, more, less)
        k = np.clip(k + np.where(upper, 1, -1), least, most)
        tail += term
    return np.clip(np.where(upper, tail, 1 - tail), 0, 1)


@F.pandas_udf(DoubleType())
def chance_of_hits(total: pd.Series, marked: pd.Series, drawn: pd.Series, hits: pd.Series) -> pd.Series:
    return pd.Series(at_least(total, marked, drawn, hits))
