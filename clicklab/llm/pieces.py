"""SentencePiece encoding and decoding of many texts at once, with numpy."""

from __future__ import annotations

import heapq
import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklab.llm.files import read_file
from clicklab.llm.word_ids import WordIds

SPACE = "▁"                                         # stands for a space within pieces
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6              # kinds of pieces in a model file
UNIGRAM, BPE = 1, 2                                      # kinds of models
_BASE = np.uint64(0x9E3779B97F4A7C15)
SHORT = 64                                               # characters; longer words are encoded alone
TEXT_CHARS = 1_000_000                                   # encoded at a time
KEPT_WORDS = 150_000                                     # that a worker remembers, at some 250 bytes each


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            shift, at = shift + 7, at + 1
            if data[at - 1] < 128:
                return value

    while at < len(data):
        key = number()
        kind = key & 7
        if kind == 0:
            yield key >> 3, number()
            continue
        size = number() if kind == 2 else {1: 8, 5: 4}[kind]
        at += size
        yield key >> 3, data[at - size:at]


class PieceModel:
    """The pieces of a SentencePiece model file and the search that its kind asks for.

    A unigram model takes the pieces with the highest sum of scores, found by the Viterbi
    algorithm. A BPE model merges the best-scored neighbours again and again, which the
    sum does not tell. Both advance all words of equal length together.
    """

    def __init__(self, data: bytes):
        message = defaultdict(list)
        for k, v in _fields(data):
            message[k].append(v)
        pieces = [dict(_fields(p)) for p in message[1]]
        trainer, normal = dict(_fields(b"".join(message[2]))), dict(_fields(b"".join(message[3])))
        self.kind = trainer.get(3, UNIGRAM)
        self.prefix, self.squeeze = normal.get(3, 1), normal.get(4, 1)
        kinds = [p.get(3, NORMAL) for p in pieces]
        if self.kind not in (UNIGRAM, BPE) or normal.get(2) or not normal.get(5, 1) or not {*kinds} <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only unigram and BPE models without a character map or user-defined pieces are read")
        texts = [p[1].decode() for p in pieces]
        scores = np.array([struct.unpack("<f", p.get(2, bytes(4)))[0] for p in pieces], np.float32)
        self.unknown = kinds.index(UNKNOWN)
        self.bytes = [i for i, k in enumerate(kinds) if k == BYTE]
        ids = np.array([i for i, k in enumerate(kinds) if k == NORMAL])
        self.longest = max(len(texts[i]) for i in ids)
        keys = np.array([self._key(texts[i]) for i in ids], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids, self.scores = keys[order], ids[order], scores[ids[order]]
        self.worst = np.float32(scores[ids].min() - 10)
        # A word ends where no piece could go on: before a space, and around a line end.
        self.splits = not any(re.search(f"[^{SPACE}]{SPACE}|\n", texts[i]) for i in ids) and bool(self.bytes)
        pairs = np.array(sorted({(ord(a) << 32) | ord(b) for i in ids for a, b in zip(texts[i], texts[i][1:])}), np.uint64)
        self.pairs = pairs
        self.decoded = [{NORMAL: t.replace(SPACE, " ").encode(), UNKNOWN: " ⁇ ".encode(), CONTROL: b"",
                         BYTE: bytes([int(t[3:5], 16)]) if k == BYTE else b""}[k] for t, k in zip(texts, kinds)]

    def _key(self, text: str) -> int:
        h = 0
        for c in text:
            h = (h * int(_BASE) + ord(c) + 1) & (1 << 64) - 1
        return h

    def _find(self, sums: np.ndarray, powers: np.ndarray, row, start, end) -> tuple[np.ndarray, np.ndarray]:
        """(place in the sorted keys, whether it is there) of the substrings start:end."""
        key = sums[row, end] - sums[row, start] * powers[end - start]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return at, self.keys[at] == key

    def _sums(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words' beginnings, from which those of all substrings follow."""
        n, length = codes.shape
        sums = np.zeros((n, length + 1), np.uint64)
        for k in range(length):
            sums[:, k + 1] = sums[:, k] * _BASE + codes[:, k] + np.uint64(1)
        return sums, np.cumprod(np.append(np.uint64(1), np.full(length, _BASE, np.uint64)))

    def _viterbi(self, codes: np.ndarray) -> np.ndarray:
        """For words of equal length, where the last piece of the best way to each place starts."""
        n, length = codes.shape
        sums, powers = self._sums(codes)
        rows = np.arange(n)
        best = np.full((n, length + 1), -np.inf, np.float32)
        best[:, 0] = 0
        back = np.zeros((n, length + 1), np.int64)
        for end in range(1, length + 1):
            for start in range(max(0, end - self.longest), end):
                at, there = self._find(sums, powers, rows, start, end)
                own = np.where(there, self.scores[at], self.worst if end - start == 1 else -np.inf).astype(np.float32)
                score = best[:, start] + own
                better = score > best[:, end]
                best[better, end], back[better, end] = score[better], start
        starts = np.zeros((n, length), bool)
        place = np.full(n, length)
        while (place > 0).any():
            open_ = place > 0
            place[open_] = back[rows[open_], place[open_]]
            starts[rows[open_], place[open_]] = True
        return starts

    def _merge(self, codes: np.ndarray) -> np.ndarray:
        """For words of equal length, where pieces start once no neighbours merge any more."""
        n, length = codes.shape
        sums, powers = self._sums(codes)
        after = np.tile(np.arange(1, length + 2), (n, 1))        # where the piece from here ends
        before = np.tile(np.arange(-1, length), (n, 1))          # where the piece up to here starts
        score = np.full((n, length + 1), -np.inf, np.float32)    # of merging the piece from here with the next

        def rate(row: np.ndarray, start: np.ndarray) -> None:
            middle = after[row, start]
            some = (start >= 0) & (middle < length)
            score[row[~some], start[~some]] = -np.inf
            row, start = row[some], start[some]
            at, there = self._find(sums, powers, row, start, after[row, middle[some]])
            score[row, start] = np.where(there, self.scores[at], -np.inf)

        every = np.indices((n, length)).reshape(2, -1)
        rate(every[0], every[1])
        starts = np.ones((n, length), bool)
        rows = np.arange(n)
        while len(rows):
            at = score[rows, :length].argmax(1)                  # the leftmost of the best
            some = score[rows, at] > -np.inf
            rows, at = rows[some], at[some]
            middle = after[rows, at]
            end = after[rows, middle]
            starts[rows, middle], score[rows, middle] = False, -np.inf
            after[rows, at], before[rows, end] = end, at
            rate(rows, at)
            earlier = before[rows, at]
            rate(rows[earlier >= 0], earlier[earlier >= 0])
        return starts

    def _merge_alone(self, codes: np.ndarray) -> np.ndarray:
        """The same for one long word, with the candidates in a heap."""
        sums, powers = self._sums(codes)
        length, zero = codes.shape[1], np.zeros(1, np.int64)
        if length == 1:
            return np.ones((1, 1), bool)
        after, before = list(range(1, length + 2)), list(range(-1, length))
        starts, heap = np.ones(length, bool), []
        at, there = self._find(sums, powers, np.zeros(length - 1, np.int64), np.arange(length - 1), np.arange(2, length + 1))
        heap = [(-float(s), k, k + 2) for k, (s, t) in enumerate(zip(self.scores[at], there)) if t]
        heapq.heapify(heap)

        def offer(start: int) -> None:
            if start >= 0 and after[start] < length:
                end = after[after[start]]
                at, there = self._find(sums, powers, zero, np.array([start]), np.array([end]))
                if there[0]:
                    heapq.heappush(heap, (-float(self.scores[at[0]]), start, end))

        while heap:
            _, start, end = heapq.heappop(heap)
            middle = after[start]
            if starts[start] and middle < end and after[middle] == end and starts[middle]:
                starts[middle], after[start], before[end] = False, end, start
                offer(start)
                offer(before[start])
        return starts[None]

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        by_length, out = defaultdict(list), [None] * len(words)
        for w, word in enumerate(words):
            by_length[len(word)].append(w)
        for length, some in by_length.items():
            if length == 0:
                for w in some:
                    out[w] = np.empty(0, np.int64)
                continue
            step = 1 if length > SHORT else 200_000 // length
            for k in range(0, len(some), step):
                own = some[k:k + step]
                codes = np.frombuffer("".join([words[w] for w in own]).encode("utf-32-le", "surrogatepass"), np.uint32)
                codes = codes.astype(np.uint64).reshape(len(own), length)
                if length > SHORT and self.kind == BPE:
                    out[own[0]] = self._in_parts(codes[0])
                    continue
                starts = self._viterbi(codes) if self.kind == UNIGRAM else self._merge(codes)
                for w, ids in zip(own, self._ids(codes, starts)):
                    out[w] = ids
        return out

    def _in_parts(self, codes: np.ndarray) -> np.ndarray:
        """A long word, such as a line without spaces, cut where no piece has the two
        characters next to each other; its parts never merge."""
        pair = (codes[:-1] << np.uint64(32)) | codes[1:]
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        cuts = np.flatnonzero(self.pairs[at] != pair) + 1
        return np.concatenate([self._ids(p[None], self._merge_alone(p[None]))[0] for p in np.split(codes, cuts)])

    def _ids(self, codes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        sums, powers = self._sums(codes)
        row, start = np.nonzero(starts)
        end = np.where(np.append(row[1:], -1) == row, np.append(start[1:], 0), codes.shape[1])
        at, there = self._find(sums, powers, row, start, end)
        ids = np.where(there, self.ids[at], self.unknown)
        if not there.all():
            if self.bytes:                                       # an unknown character is spelt in bytes
                spelt = [[i] if t else [self.bytes[b] for b in chr(int(codes[r, s])).encode("utf-8", "replace")]
                         for i, t, r, s in zip(ids.tolist(), there.tolist(), row, start)]
                row, ids = np.repeat(row, [len(s) for s in spelt]), np.array([i for s in spelt for i in s])
            else:                                                # unknown neighbours are one
                keep = there | np.append(True, there[:-1] | (row[1:] != row[:-1]))
                row, ids = row[keep], ids[keep]
        ends = np.searchsorted(row, np.arange(len(codes) + 1)).tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def words(self, text: str) -> list[str]:
        """The text in parts that pieces never cross."""
        if self.squeeze:
            text = re.sub(" +", " ", text).strip(" ")
        if not text:
            return []
        text = " " * bool(self.prefix) + text
        if not self.splits:
            return [text]
        if "  " not in text and " \n" not in text and text[-1] != " ":     # no spaces in a row
            parts = []
            for k, line in enumerate(text.split("\n")):
                first, *rest = line.split(" ")
                parts += ["\n"] * bool(k) + [first] * bool(first)
                parts += [" " + w for w in rest]
            return parts
        return re.findall(r"\n| *[^ \n]+| +", text)

    def decode(self, ids: list[int]) -> str:
        """The text that the ids spell; bytes that are no UTF-8 become U+FFFD."""
        text = b"".join(map(self.decoded.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@cache
def _model(data: bytes) -> tuple[PieceModel, WordIds]:
    """A model and the words it has encoded, kept by a worker for its later tasks."""
    model = PieceModel(data)
    return model, WordIds(lambda words: model.encode_words([w.replace(" ", SPACE) for w in words]), KEPT_WORDS)


def _encode(data: bytes):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, ids_of = _model(data)
        for texts in batches:
            parts, words, ends = [], [], [0]

            def flush() -> None:
                flat, upto = ids_of(words)
                parts.append(pa.ListArray.from_arrays(upto[ends].astype(np.int32), flat.astype(np.int32)))
                words.clear()
                ends[:] = [0]

            size = 0
            for text in texts:
                text = text.as_py() or ""
                words += model.words(text)
                ends.append(len(words))
                size += len(text)
                if size > TEXT_CHARS:
                    flush()
                    size = 0
            flush()
            yield pa.concat_arrays(parts)
    return run


def _decode(data: bytes):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(data)[0]
        for lists in batches:
            yield pa.array([None if ids is None else model.decode(ids.tolist()) for ids in
                            (None if x.values is None else x.values.to_numpy() for x in lists)], pa.string())
    return run


def with_pieces(docs: DataFrame, model: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the piece ids of every whole text, as the SentencePiece library gives
    them. A null text has none, like an empty one. ``model`` is the path or address of a
    model file. A column named ``ids_col`` is replaced."""
    run = _encode(read_file(model))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return run(batches)

    return docs.withColumn(ids_col, encode(F.col(text_col)))


def with_round_trip(docs: DataFrame, model: str, text_col: str = "text", ids_col: str = "token_ids",
                    back_col: str = "decoded") -> DataFrame:
    """``docs`` with what :func:`with_pieces` and :func:`with_text` give, in one pass of one
    worker: the piece ids of every whole text, and the text that they spell."""
    data = read_file(model)
    encode_all, decode_all = _encode(data), _decode(data)

    @F.arrow_udf("ids array<int>, text string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encode_all(batches):
            yield pa.StructArray.from_arrays([ids, next(decode_all(iter([ids])))], ["ids", "text"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (ids_col, back_col)]
    return docs.select(*kept, both(F.col(text_col)).alias("_both")).select(
        *kept, F.col("_both.ids").alias(ids_col), F.col("_both.text").alias(back_col))


def with_text(docs: DataFrame, model: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """``docs`` with the text that the piece ids spell; null ids give null. A column named
    ``text_col`` is replaced."""
    run = _decode(read_file(model))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return run(batches)

    return docs.withColumn(text_col, decode(F.col(ids_col)))
