"""Quality scores from how well two zstandard dictionaries compress a text."""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 1000          # a text is compressed in pieces, so that its length doesn't count
DICTIONARY_BYTES = 1 << 17
LEVEL = 3
# Texts of about this size or less lean on the share of good texts.
SHORT_BYTES = 200


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[k:k + PIECE_BYTES] for k in range(0, len(data), PIECE_BYTES)]


@dataclass(frozen=True)
class QualityModel:
    """A dictionary of bad texts, one of good texts, and the weights that turn the
    difference of compressed sizes into a probability."""

    bad: bytes
    good: bytes
    weights: tuple[float, ...]

    def differences(self, texts: Iterator[str | None]) -> np.ndarray:
        """Per text: bytes that the good dictionary saves over the bad one, a byte of
        text, and how short the text is."""
        compress = []
        for data in (self.bad, self.good):
            # A trained dictionary is told by its first bytes; other content is used as it is.
            known = zstandard.ZstdCompressionDict(data)
            known.precompute_compress(level=LEVEL)
            compress.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False,
                                                     write_dict_id=False).compress)
        rows = []
        for text in texts:
            pieces = _pieces(text)
            size = sum(map(len, pieces)) + SHORT_BYTES
            saved = sum(len(compress[0](p)) - len(compress[1](p)) for p in pieces)
            rows.append((1.0, saved / size, SHORT_BYTES / size))
        return np.array(rows).reshape(-1, 3)

    def scores(self, texts: Iterator[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.differences(texts) @ np.array(self.weights), -500, 500)))


def _shuffled_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pieces of each whole text, numbered in an order that the text's checksum draws."""
    for batch in batches:
        for label, text in zip(batch["label"], batch["text"]):
            pieces = _pieces(text)
            random.Random(zlib.crc32(b"".join(pieces))).shuffle(pieces)
            yield pd.DataFrame({"label": label, "turn": range(len(pieces)), "piece": pieces})


def _dictionary(samples: list[bytes]) -> bytes:
    # The trainer tests its choices on the last samples, which must be like the others.
    random.Random(7).shuffle(samples)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:                        # too few samples to train on
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression with a light penalty, by Newton's method."""
    scale = np.maximum(np.abs(x).max(0), 1e-9)
    x, w = x / scale, np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + penalty * np.eye(len(w)),
                               x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w / scale


def fit_quality(docs: DataFrame, labels: DataFrame, max_texts: int = 3000, max_pieces: int = 4000,
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on the whole texts of at most ``max_texts`` good (label 1) and as many bad (0) ids,
    chosen by hash. Other labels, null ones included, and null or empty texts are ignored. Of
    several texts with one id, the smallest counts.

    About half of the texts make the dictionaries, from at most ``max_pieces`` pieces of
    ``PIECE_BYTES`` of each kind: one from anywhere in every text before a second from any,
    so that long texts don't crowd out the others. The other half, which the dictionaries
    have not seen, calibrates the score. Where a half lacks texts of one kind, every
    score is the share of good texts, smoothed by one text of each kind.
    """
    own = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    first, second = (own.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(max_texts) for k in (0, 1))
    # The chosen ids are few by their limit, so the documents stay where they are.
    picked = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text != ''")
                  .join(F.broadcast(first.unionByName(second)), "id")
                  .groupBy("id", "label").agg(F.min("text").alias("text")).persist())
    half = F.pmod(F.xxhash64(F.lit("half"), "id"), F.lit(2))
    pieces = (picked.where(half == 0).select("label", "text")
                    .mapInPandas(_shuffled_pieces, "label int, turn int, piece binary"))
    samples = [[bytes(r.piece) for r in pieces.where(F.col("label") == k)
                .orderBy("turn", F.xxhash64("piece"), "piece").limit(max_pieces).collect()] for k in (0, 1)]
    model = QualityModel(*map(_dictionary, samples), (0.0, 0.0, 0.0)) if all(samples) else None
    seen = []
    if model:
        @F.pandas_udf("array<double>")
        def differences(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(list(model.differences(texts)))

        seen = sorted((r.label, r.x) for r in picked.where(half == 1).select("label", differences("text").alias("x")).collect())
    if len({label for label, _ in seen}) < 2:
        counts = {r["label"]: r["count"] for r in picked.groupBy("label").count().collect()}
        share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        fitted = QualityModel(b"", b"", (float(np.log(share / (1 - share))), 0.0, 0.0))
    else:
        y, x = (np.array(values, dtype=float) for values in zip(*seen))
        fitted = QualityModel(model.bad, model.good, tuple(_logistic(x, y).tolist()))
    picked.unpersist()
    return fitted


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 for every row, higher for texts that are likelier
    good. Whole texts are read; a null text scores as an empty one. A column named
    ``score_col`` is replaced."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts))

    return docs.withColumn(score_col, score(F.col(text_col)))
