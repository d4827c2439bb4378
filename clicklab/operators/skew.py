"""Joins that stay balanced when one key holds a large share of the rows.

A crawler or test account can own a tenth or more of all events. A plain shuffle join
on ``user_id`` sends all of its rows to one task, and the per-user aggregate that
follows keeps them there. ``salted_join`` spreads the rows of hot keys over
``salts`` sub-keys and copies the matching rows of the other side to every sub-key;
a following ``groupBy(key)`` then runs partial aggregation inside each join task, so
no task ever holds a whole hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds at least this many rows. The hot-key list then has at
# most rows / HOT_KEY_ROWS entries, which bounds what is broadcast: at 10^12 rows it
# is at most ~10^6 keys (about 16 MB).
HOT_KEY_ROWS = 1 << 20
# Number of sub-keys a hot key is spread over.
SALTS = 64

_SALT = "_salt"
_HOT = "_hot"


def hot_keys(df: DataFrame, key: str | Sequence[str], min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Keys with at least ``min_rows`` rows (a partial aggregate, so skew-safe itself)."""
    keys = [key] if isinstance(key, str) else list(key)
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= F.lit(min_rows))
              .select(*keys, F.lit(True).alias(_HOT)))


def salted_join(big: DataFrame, other: DataFrame, key: str | Sequence[str], *, how: str = "inner",
                salt_cols: Sequence[str] | None = None, min_rows: int = HOT_KEY_ROWS,
                salts: int = SALTS) -> DataFrame:
    """Equi-join ``big`` to ``other`` on ``key`` (one column or several) with hot keys
    of ``big`` spread out.

    ``salt_cols`` (default: every column of ``big``) feed a deterministic hash that
    picks a row's sub-key, so a recomputed task sends each row to the same place.
    The hot-key list is broadcast; its size is bounded by ``rows / min_rows``.
    ``how`` is ``inner`` or ``left`` (``big`` on the left).
    """
    keys = [key] if isinstance(key, str) else list(key)
    hot = F.broadcast(hot_keys(big, keys, min_rows))
    cols = list(salt_cols or big.columns)
    big_s = (big.join(hot, keys, "left")
                .withColumn(_SALT, F.when(F.col(_HOT), F.pmod(F.xxhash64(*cols), F.lit(salts)))
                                     .otherwise(F.lit(0)).cast("int"))
                .drop(_HOT))
    other_s = (other.join(hot, keys, "left")
                    .withColumn(_SALT, F.explode(
                        F.when(F.col(_HOT), F.sequence(F.lit(0), F.lit(salts - 1)))
                         .otherwise(F.array(F.lit(0)))))
                    .drop(_HOT))
    return big_s.join(other_s, keys + [_SALT], how).drop(_SALT)
