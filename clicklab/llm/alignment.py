"""Links between the tokens that two tokenizers give the same texts.

Tokens are the rows of sparse matrices in compressed form, whose columns are the bytes of
the text or groups of tokens. Products of such matrices link the tokens of one tokenizer
to those of the other.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklab.llm.files import read_file
from clicklab.llm.pretokens import PreTokens, pre_tokens
from clicklab.llm.token_counts import part_pieces, piece_processor
from clicklab.sources.scratch import Scratch

# Pairs of ids that make up more than this share of all links are broadcast. There are fewer
# of them than 1 / COMMON, whatever the number of texts, with some 40 bytes each.
COMMON = 1e-6
BLOCK_BYTES = 200_000                 # text whose matrices are multiplied at a time
JOINED = 500                          # pre-tokens encoded in a row
ALIGNED = 10_000                      # pre-tokens aligned at a time
SLICE_BYTES = 500_000               # text whose figures are added up at a time
# Where byte-level BPE cuts a text before it merges; the JSON files call it "use_regex".
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class Incidence:
    """A sparse matrix of counts: row i has ``counts`` at ``columns``, from place
    ``starts[i]`` to ``starts[i + 1]``. Columns never fall from entry to entry."""

    starts: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, columns: np.ndarray) -> Incidence:
        return cls(np.append(0, np.cumsum(sizes)), columns, np.ones(len(columns), np.int64))

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self, columns: int) -> Incidence:
        """As neither rows nor columns fall, the entries keep their order."""
        return Incidence(np.searchsorted(self.columns, np.arange(columns + 1)), self.rows(), self.counts)

    def times(self, other: Incidence) -> Incidence:
        """The product, row by row: each entry (i, k) adds row k of ``other`` to row i.
        Entries that meet in one place are neighbours."""
        sizes = np.diff(other.starts)[self.columns]
        first = np.cumsum(sizes) - sizes
        entry = np.repeat(other.starts[self.columns] - first, sizes) + np.arange(sizes.sum())
        row, column = np.repeat(self.rows(), sizes), other.columns[entry]
        counts = np.repeat(self.counts, sizes) * other.counts[entry]
        new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (column[1:] != column[:-1]))[:len(row)])
        return Incidence(np.searchsorted(row[new], np.arange(len(self.starts))), column[new],
                         np.add.reduceat(counts, new) if len(new) else counts)


class TokenPair:
    """Two tokenizers, byte-level BPE (a) and SentencePiece (b), and the bytes of their tokens."""

    def __init__(self, a: bytes, b: bytes):
        model = json.loads(a)["model"]
        vocabulary, merges = model["vocab"], [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        merged = [vocabulary["".join(m)] for m in merges]
        if merged != sorted(merged):
            raise ValueError("the byte-level tokenizer must number its tokens in the order of its merges")
        # Byte-level tokens spell each byte by a character: the printable ones of Latin-1 by
        # themselves, all others by those from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [c for c in range(256) if c not in plain]
        byte_of = {chr(c): c for c in plain} | {chr(256 + k): c for k, c in enumerate(others)}
        ordinary = {*merged, *(k for t, k in vocabulary.items() if t in byte_of)}
        ranks = {bytes(map(byte_of.__getitem__, t)): k for t, k in vocabulary.items() if k in ordinary}
        self.a = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = piece_processor(b)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            self.a_bytes[k] = token
        pieces = [self.b.id_to_piece(k) for k in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
                        for p in pieces]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))

    def encode(self, parts: list[str]) -> tuple[list[int], list[int], list[int]]:
        """(a's ids, b's ids, numbers of the parts), for all pre-tokens that the tokens of
        both spell, in a row. Their order may change."""
        # Only parts that could stand within a text have the same tokens in a row.
        inner, alone = [], []
        for k, part in enumerate(parts):
            (inner if "!" <= part[-1] <= "~" or "\u00c0" <= part[-1] <= "\u07ff" else alone).append(k)
        rows = [inner[k:k + JOINED] for k in range(0, len(inner), JOINED)] + [[k] for k in alone]
        a_ids, b_ids, kept = [], [], []
        while rows:
            texts = ["".join([parts[k] for k in row]) for row in rows]
            again = []
            for row, text, b in zip(rows, texts, part_pieces(self.b, texts)):
                a, spelt = self.a.encode_ordinary(text), text.encode()
                if b"".join([self.a_bytes[i] for i in a]) == spelt == b"".join([self.b_bytes[i] for i in b]):
                    a_ids += a
                    b_ids += b
                    kept += row
                elif len(row) > 1:
                    again += [[k] for k in row]
            rows = again
        return a_ids, b_ids, kept


@cache
def _pair(a: bytes, b: bytes) -> TokenPair:
    return TokenPair(a, b)


class Alignment:
    """The links of tokens that spell the same bytes. ``rows`` and ``columns`` are the tokens
    of a and b that share bytes; ``group_links`` tells how many of b's tokens are in the
    group of each token of a. Groups end where tokens of both end."""

    def __init__(self, pair: TokenPair, a: list[int], b: list[int]):
        self.a, self.b = np.array(a, np.int64), np.array(b, np.int64)
        a_sizes, b_sizes = pair.a_sizes[self.a], pair.b_sizes[self.b]
        self.a_ends, self.b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
        self.ends = np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)
        self.a_groups, self.b_groups = np.searchsorted(self.ends, self.a_ends), np.searchsorted(self.ends, self.b_ends)
        # No link reaches over a group's end, so blocks of whole groups are multiplied alone.
        size = int(self.ends[-1]) if len(self.ends) else 0
        cuts = np.searchsorted(self.ends, np.arange(BLOCK_BYTES, size + BLOCK_BYTES, BLOCK_BYTES)).clip(max=len(self.ends) - 1)
        none = np.empty(0, np.int64)
        rows, columns, group_links, a0, b0 = [none], [none], [none], 0, 0
        for cut in np.unique(cuts) if size else ():
            a1, b1 = (int(np.searchsorted(x, self.ends[cut], "right")) for x in (self.a_ends, self.b_ends))
            own, other = a_sizes[a0:a1], b_sizes[b0:b1]
            links = Incidence.of(own, np.arange(own.sum())).times(Incidence.of(other, np.arange(other.sum())).transposed(other.sum()))
            rows.append(links.rows() + a0)
            columns.append(links.columns + b0)
            first = self.a_groups[a0]
            own, other = (Incidence.of(np.ones(len(g), np.int64), g - first) for g in (self.a_groups[a0:a1], self.b_groups[b0:b1]))
            group_links.append(np.diff(own.times(other.transposed(cut + 1 - first)).starts))
            a0, b0 = a1, b1
        self.rows, self.columns, self.group_links = map(np.concatenate, (rows, columns, group_links))

    def id_pairs(self) -> np.ndarray:
        """Both ids of every link in one number."""
        return self.a[self.rows] << 32 | self.b[self.columns]

    def groups(self, upto: np.ndarray) -> list[str]:
        """The groups up to each of the given bytes as "a,a|b;a|b,b;", with the ids in decimal."""
        group = np.concatenate([self.a_groups, self.b_groups])
        side = np.repeat([0, 1], [len(self.a), len(self.b)])
        order = np.argsort(group * 2 + side, kind="stable")
        group, side = group[order], side[order]
        last = np.append((group[1:] != group[:-1]) | (side[1:] != side[:-1]), True)[:len(group)]
        ids = np.concatenate([self.a, self.b])[order]
        kinds, places = np.unique(ids * 3 + np.where(last, 1 + side, 0), return_inverse=True)
        spelt = [f"{k // 3}{',|;'[k % 3]}" for k in kinds.tolist()]
        tokens = [spelt[k] for k in places.tolist()]
        cuts = (np.searchsorted(self.a_ends, upto, "right") + np.searchsorted(self.b_ends, upto, "right")).tolist()
        return ["".join(tokens[x:y]) for x, y in zip([0, *cuts], cuts)]


FIGURES = ["n_a", "n_b", "n_groups", "n_group_links", "n_links"]


def _align_parts(pair: TokenPair, parts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray]:
    """(numbers of the parts that are spelt, a row of figures for each, its groups, linked
    ids of all in a row)."""
    a, b, kept = pair.encode(parts)
    x = Alignment(pair, a, b)
    upto = np.cumsum([len(parts[k].encode()) for k in kept]).astype(np.int64)
    ends = [np.append(0, np.searchsorted(e, upto, "right")) for e in (x.a_ends, x.b_ends, x.ends)]
    sums = [*ends, np.append(0, np.cumsum(x.group_links))[ends[0]], np.searchsorted(x.rows, ends[0])]
    return np.array(kept, np.int64), np.diff(sums).T, x.groups(upto), x.id_pairs()


def _aligned(pair: TokenPair, parts: PreTokens) -> dict[str, pa.Array]:
    """The figures, groups and linked ids of some texts. Tokens never reach over a pre-token's
    end, so each distinct one is aligned once and what it has is added up."""
    place, groups = np.full(len(parts.distinct), -1), []
    figures, pairs = [np.empty((0, len(FIGURES)), np.int64)], [np.empty(0, np.int64)]
    for first in range(0, len(parts.distinct), ALIGNED):
        kept, *found = _align_parts(pair, parts.distinct[first:first + ALIGNED])
        place[first + kept] = len(groups) + np.arange(len(kept))
        figures.append(found[0])
        groups += found[1]
        pairs.append(found[2])
    figures, pairs = np.concatenate(figures), np.concatenate(pairs)
    link_starts = np.cumsum(figures[:, -1]) - figures[:, -1]

    texts = np.repeat(np.arange(len(parts.offsets) - 1), np.diff(parts.offsets))
    own = place[parts.index]
    spelt = ~np.isin(texts, texts[own < 0])                  # texts with a part that isn't spelt have no tokens
    own, sizes = own[spelt], np.bincount(texts[spelt], minlength=len(parts.offsets) - 1)
    offsets = np.append(0, np.cumsum(sizes))
    out = {name: pa.array(np.diff(np.append(0, np.cumsum(f[own]))[offsets])) for name, f in zip(FIGURES, figures.T)}
    spelt_groups = [groups[k] for k in own.tolist()]
    out["groups"] = pa.array(["".join(spelt_groups[i:j])[:-1] for i, j in zip(offsets.tolist(), offsets[1:].tolist())], pa.string())
    count = figures[own, -1]
    before = np.append(0, np.cumsum(count))
    links = pairs[np.repeat(link_starts[own] - before[:-1], count) + np.arange(before[-1])]
    out["links"] = pa.ListArray.from_arrays(pa.array(before[offsets].astype(np.int32)), pa.array(links))
    return out


def align_tokens(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text",
                 common: float = COMMON, groups_as: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """How the tokens of two tokenizers match in each text. ``a_file`` is a byte-level BPE
    tokenizer's JSON file, given the text after a space; ``b_file`` a SentencePiece model,
    which puts that space before texts itself. Special tokens' strings are ordinary text.

    Returns a row for each row of ``docs``, with its id and

    * ``n_a``, ``n_b``: the number of tokens;
    * ``n_groups``, ``groups``: the smallest groups of neighbouring tokens with the same
      bytes, as "a,a|b;a|b,b" in decimal ids. This text is longer than the document:
      ``groups_as`` can reduce it before rows are shuffled;
    * ``n_group_links``: pairs of tokens that share a group;
    * ``n_links``: pairs of tokens that share bytes;
    * ``count_sum``: over these links, how often the pair's two ids are linked in all texts;
    * ``n_best``: links whose two ids are linked as often as the second one is with any.

    A text that is null, empty, or not spelt by either tokenizer's tokens has no tokens and
    empty ``groups``. Other columns are ignored; repeated rows count as texts of their own.
    """
    scratch = Scratch(docs.sparkSession, "align_tokens")
    a_data, b_data = read_file(a_file), read_file(b_file)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(a_data, b_data)
        for batch in batches:
            at = 0
            for parts in pre_tokens(batch.column("text"), SLICE_BYTES):
                found = _aligned(pair, parts)
                yield pa.RecordBatch.from_pydict({"id": batch.column("id").slice(at, len(found["links"])), **found})
                at += len(found["links"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in FIGURES)}, groups string, links array<long>"
    texts = scratch.keep(texts.mapInArrow(align, schema).withColumns(
        {"groups": groups_as(F.col("groups")), "row": F.monotonically_increasing_id()}), "texts")

    links = texts.select("row", F.explode("links").alias("pair"))
    counts = scratch.keep(links.groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "counts")
    b_id = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    most = counts.groupBy(b_id.alias("b")).agg(F.max("n").alias("most"))       # a row for each of b's tokens
    rated = scratch.keep(counts.join(F.broadcast(most), b_id == F.col("b"))
                               .select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "rated")
    common_pairs = F.broadcast(rated.where(F.col("n") > (rated.agg(F.sum("n")).first()[0] or 0) * common))

    def summed(df: DataFrame) -> DataFrame:
        return df.groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))

    found = summed(links.join(common_pairs, "pair")).unionByName(
        summed(links.join(common_pairs, "pair", "left_anti").join(rated, "pair")))
    sums = found.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return (texts.drop("links").join(sums, "row", "left")
                 .select(F.col("id").alias(id_col), *FIGURES, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups"))
