"""Token ids in Arrow files of equal-length sequences, for random access without copying.

A row of a file is a sequence: ``input_ids`` and ``mask`` are fixed-size lists, so that
sequence k starts at a known place of the memory-mapped file, and ``documents`` lists
the pieces of documents in it. Documents follow each other without gaps; only a file's
last sequence is filled up, with the mask unset there. Ids take two bytes each where the
vocabulary allows it.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab.llm.files import new_file, open_file, read_file
from clicklab.llm.word_ids import WordIds

SEQUENCE = 2048
TEXT_BYTES = 4_000_000                # text encoded at a time
_MARK = re.compile(r"(?<=[^\W\d_])([.,])(?=[ \n]|$)")
PIECE = pa.struct([("id", pa.int64()), ("at", pa.int32()), ("length", pa.int32()), ("begins", pa.bool_())])


def _words(text: str) -> list[str]:
    """The text in parts that have the same ids alone. Lower-casing and cutting off the
    mark after a word leave fewer different parts. Σ, whose lower case depends on its
    place in Python, and special tokens, which only count in lower case, forbid the first."""
    if "Σ" not in text and "<|" not in text:
        text = text.lower()
    return _MARK.sub(r" \1", text).replace("\n", " ").split(" ")


@cache
def _encoder(data: bytes) -> tuple[WordIds, int]:
    """Word lookup of a tokenizer file, kept by a worker for its later tasks, and the
    size of the vocabulary.

    The tokenizer must lower-case texts, drop white space and part letters from marks, so
    that the words of :func:`_words` have the same ids alone and in a text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"       # Spark runs a task on every core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_buffer(data)
    vocabulary = tokenizer.get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(words: list[str]) -> list[np.ndarray]:
        # A run of letters ends with the one token that says so. Many of them are encoded
        # in a row, which takes half the time, and parted after those tokens.
        found: dict[str, np.ndarray] = {}
        letters = [w for w in words if w.isalpha()]
        groups = [letters[k:k + 500] for k in range(0, len(letters), 500)]
        for group, e in zip(groups, tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(e.ids, np.uint32)
            cuts = [0, *(np.flatnonzero(ends[ids]) + 1).tolist()]
            if len(cuts) == len(group) + 1:              # else a letter became a letter and a mark
                found.update((w, ids[a:b]) for w, a, b in zip(group, cuts, cuts[1:]))
        alone = [w for w in words if w not in found]
        found.update((w, np.array(e.ids, np.uint32)) for w, e in
                     zip(alone, tokenizer.encode_batch_fast(alone, add_special_tokens=False)))
        return [found[w] for w in words]

    probe = "It's a Test, of 12.5 words...\nÉTÉ (x)!"
    if np.concatenate(encode(_words(probe))).tolist() != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError("the tokenizer must lower-case texts, drop white space and mark the ends of words")
    return WordIds(encode), tokenizer.get_vocab_size()


def _encoded(batches: Iterator[pa.RecordBatch], words: WordIds, end_id: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """(document ids, token ids of all, tokens of each with its end id) by some texts at a time."""
    def run(ids: list, texts: list[str]):
        split = [_words(t) for t in texts]
        flat, upto = words([w for s in split for w in s])
        ends = upto[np.cumsum([len(s) for s in split])]
        return ids, np.insert(flat, ends, end_id), np.diff(ends, prepend=0) + 1

    ids, texts, size = [], [], 0
    for batch in batches:
        for i, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            ids.append(i)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= TEXT_BYTES:
                yield run(ids, texts)
                ids, texts, size = [], [], 0
    if ids:
        yield run(ids, texts)


def _sequences(ids: list, tokens: np.ndarray, counts: np.ndarray, begun: bool, schema: pa.Schema) -> pa.RecordBatch:
    """Whole sequences of the tokens, the last one filled up. ``begun``: the first
    document began in an earlier batch."""
    n = -(-len(tokens) // SEQUENCE)
    starts = np.cumsum(counts) - counts
    cuts = np.union1d(starts, np.arange(0, len(tokens), SEQUENCE))
    of = np.searchsorted(starts, cuts, "right") - 1
    begins = starts[of] == cuts
    begins[0] &= not begun
    pieces = pa.StructArray.from_arrays(
        [pa.array(ids, pa.int64()).take(pa.array(of)), pa.array((cuts % SEQUENCE).astype(np.int32)),
         pa.array(np.diff(np.append(cuts, len(tokens))).astype(np.int32)), pa.array(begins)], fields=list(PIECE))
    offsets = np.searchsorted(cuts, np.arange(n + 1) * SEQUENCE).astype(np.int32)
    filled = np.zeros(n * SEQUENCE, schema.field("input_ids").type.value_type.to_pandas_dtype())
    filled[:len(tokens)] = tokens
    mask = np.arange(n * SEQUENCE) < len(tokens)
    return pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(pa.array(filled), SEQUENCE),
         pa.FixedSizeListArray.from_arrays(pa.array(mask), SEQUENCE),
         pa.ListArray.from_arrays(offsets, pieces)], schema=schema)


def _write(folder: str, tokenizer: bytes, end_id: int, batch_sequences: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        words, vocabulary = _encoder(tokenizer)
        kind = pa.uint16() if max(vocabulary, end_id + 1) <= 1 << 16 else pa.uint32()
        schema = pa.schema([("input_ids", pa.list_(kind, SEQUENCE)), ("mask", pa.list_(pa.bool_(), SEQUENCE)),
                            ("documents", pa.list_(PIECE))])
        total, uri = 0, f"{folder}/part-{part:06d}.arrow"
        with new_file(uri) as out, pa.ipc.new_file(out, schema) as file:
            ids, tokens, counts, begun = [], np.empty(0, np.uint32), np.empty(0, np.int64), False
            for more in _encoded(batches, words, end_id):
                ids, tokens, counts = ids + more[0], np.append(tokens, more[1]), np.append(counts, more[2])
                total += len(more[1])
                while len(tokens) > (upto := SEQUENCE * batch_sequences):
                    ends = np.cumsum(counts)
                    last = int(np.searchsorted(ends, upto))          # the document that the cut is in
                    own = np.append(counts[:last], upto - (ends[last] - counts[last]))
                    file.write_batch(_sequences(ids[:last + 1], tokens[:upto], own, begun, schema))
                    rest = ends[last] - upto
                    begun = rest > 0
                    ids, tokens = ids[last + (not begun):], tokens[upto:]
                    counts = np.append(rest, counts[last + 1:]) if begun else counts[last + 1:]
            if len(tokens):
                file.write_batch(_sequences(ids, tokens, counts, begun, schema))
        yield pa.RecordBatch.from_pydict({"part": [part], "uri": [uri], "tokens": [total]})
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, files: int | None = None,
                      batch_sequences: int = 256, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text with a tokenizer file, append ``end_id`` to each and write all ids in the order of the
    documents' ids (null first). Returns (part, uri, tokens) for every file; the order of
    the parts is the order of the ids.

    A null text counts as empty and has the end id only. Rows that repeat an id follow
    each other. No special tokens are added. Other columns are ignored. ``files`` defaults
    to the session's number of shuffle partitions; a file's record batches hold
    ``batch_sequences`` sequences each.
    """
    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    written = (rows.repartitionByRange(files, F.col("id").asc_nulls_first())
                   .sortWithinPartitions(F.col("id").asc_nulls_first(), "text")
                   .mapInArrow(_write(folder, read_file(tokenizer), end_id, batch_sequences), "part long, uri string, tokens long"))
    # The list of files is written at once, so that reading it never encodes again.
    written.write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, start in zip(batch.column("uri").to_pylist(), batch.column("start").to_pylist()):
            out: dict[str, list] = {"id": [], "start": [], "n_tokens": [], "ids_crc32": []}
            with open_file(uri) as source:
                file = pa.ipc.open_file(source)
                for k in range(file.num_record_batches):
                    sequences = file.get_batch(k)
                    ids = sequences.column("input_ids").flatten().to_numpy()
                    lists = sequences.column("documents")
                    pieces = lists.flatten()
                    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                    at = row * SEQUENCE + pieces.field("at").to_numpy()
                    for doc, a, n, begins in zip(pieces.field("id").to_pylist(), at.tolist(),
                                                 pieces.field("length").to_pylist(), pieces.field("begins").to_pylist()):
                        if begins:
                            for name, value in zip(out, (doc, start, 0, 0)):
                                out[name].append(value)
                        out["ids_crc32"][-1] = zlib.crc32(ids[a:a + n].astype("<u4").tobytes(), out["ids_crc32"][-1])
                        out["n_tokens"][-1] += n
                        start += n
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([(name, pa.int64()) for name in out]))


def read_token_index(spark: SparkSession, files: DataFrame) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) for every document in the files: its place in the
    row of all ids, its number of ids and the CRC-32 of them as little-endian 32-bit
    integers. ``files`` is what :func:`write_token_files` returned."""
    listed = files.orderBy("part").collect()             # one row for each file
    starts = np.cumsum([0] + [r.tokens for r in listed])[:-1].tolist()
    rows = [(r.uri, s) for r, s in zip(listed, starts)]
    return (spark.createDataFrame(rows, "uri string, start long").repartition(max(1, len(rows)), "uri")
                 .mapInArrow(_read, "id long, start long, n_tokens long, ids_crc32 long"))
