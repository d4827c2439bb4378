"""Stretches of a text whose words repeat periodically, and the text without the repeats."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run has at least so many words, and so many times its period.
MIN_WORDS, MIN_PERIODS = 24, 3
# So many equal words in a row are compared at once for the shortest periods. A run's words
# equal those a period before for at least twice as many words (less one), wherever it starts.
_BLOCK = 8
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def word_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words``, by start and period.

    A run is a stretch with the smallest period p, so that words p apart are equal, which
    no neighbouring word extends. All lags between equal words are followed as diagonals:
    each block of words that occurred before adds its length to the diagonal of every
    earlier occurrence, and a diagonal that ends with enough equal words is a run. For
    longer periods blocks are longer, in proportion, so that the work is n log n at most,
    also where one word fills the text.
    """
    n = len(words)
    if n < MIN_WORDS:
        return []
    numbers: dict = {}
    number = [numbers.setdefault(w, len(numbers)) for w in words]
    found: dict[tuple[int, int], int] = {}

    def end(lag: int, first: int, upto: int) -> None:
        """The words from ``first`` to ``upto`` equal those ``lag`` before; so may some next to them."""
        while first > lag and number[first - 1] == number[first - 1 - lag]:
            first -= 1
        while upto < n and number[upto] == number[upto - lag]:
            upto += 1
        start, length = first - lag, upto - first + lag
        if length >= max(MIN_WORDS, MIN_PERIODS * lag):
            # Multiples of the period end with the same stretch.
            found[start, length] = min(lag, found.get((start, length), lag))

    names, size, least = np.array(number), 1, 1
    while least * MIN_PERIODS <= n:
        while size < max(_BLOCK, least):                     # equal blocks have equal names
            names = np.unique(names[:-size] * n + names[size:], return_inverse=True)[1]
            size *= 2
        again = np.flatnonzero(np.bincount(names)[names] > 1)
        if not len(again):                                   # longer blocks don't occur again either
            break
        # Within a known run, its period's multiples tell nothing new.
        known = {at: (start, period) for (start, length), period in found.items()
                 for at in range(-(-start // size) * size, start + length - size + 1, size)}
        earlier, active = defaultdict(list), {}
        for at, name in zip(again.tolist(), names[again].tolist()):
            if at % size == 0:
                start, period = known.get(at, (n, 1))
                for before in reversed(earlier[name]):
                    lag = at - before
                    if lag >= 2 * size:
                        break
                    if lag < least or before >= start and lag % period == 0:
                        continue
                    first, upto = active.get(lag, (at, at))
                    if upto != at:
                        end(lag, first, upto)
                        first = at
                    active[lag] = first, at + size
            earlier[name].append(at)
        for lag, (first, upto) in active.items():
            end(lag, first, upto)
        least = 2 * size
    return sorted((start, length, period) for (start, length), period in found.items())


def _repeats(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    words = (text or "").encode().split()                    # at the space and U+0009 to U+000D
    runs = sorted(word_runs(words), key=lambda r: (r[0], r[2]))
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[k] for k in np.flatnonzero(kept)]
    return runs, b" ".join(words).decode()


def _repeats_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        found = [_repeats(t.as_py()) for t in texts]
        offsets = np.cumsum([0] + [len(runs) for runs, _ in found]).astype(np.int32)
        flat = np.array([r for runs, _ in found for r in runs], np.int64).reshape(-1, 3)
        runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(c) for c in flat.T.copy()], fields=list(_RUN)))
        yield pa.StructArray.from_arrays([runs, pa.array([c for _, c in found], pa.string())], ["runs", "collapsed"])


def with_periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``runs``, all periodic runs of each whole text's words, by start and
    period, and ``collapsed``, the text without the words that a run holds after its first
    period, joined by single spaces.

    Words are runs of characters other than the space and U+0009 to U+000D, and are
    compared exactly. A null text has no runs and an empty ``collapsed``. Columns named as
    the new ones are replaced; all others, and repeated rows, pass through.
    """
    repeats_of = F.arrow_udf(_repeats_of, "runs array<struct<start: long, length: long, period: long>>, collapsed string")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.select(*kept, repeats_of(F.col(text_col)).alias("_repeats")).select(
        *kept, F.col("_repeats.runs").alias("runs"), F.col("_repeats.collapsed").alias("collapsed"))


def strongest_run(runs: Column | str) -> Column:
    """The run that repeats its period most often, the first of equals; null without runs."""
    runs = F.col(runs) if isinstance(runs, str) else runs
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
