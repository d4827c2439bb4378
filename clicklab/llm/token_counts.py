"""Numbers of SentencePiece tokens, without a list of tokens for any text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clicklab.llm.files import read_file
from clicklab.llm.pretokens import PreTokens, pre_tokens

_PROBE = " A probe:  two  spaces \n\n lines,\tend\n."


@cache
def piece_processor(model: bytes) -> SentencePieceProcessor:
    """A model that a worker keeps for its later tasks. An error if its pieces reach over
    the start of a word, as a word's pieces would then depend on its neighbours."""
    library = SentencePieceProcessor(model_proto=model)
    if any(re.search("[^▁]▁|\n", library.id_to_piece(i)) for i in range(library.vocab_size())):
        raise ValueError("the model has pieces that reach over the start of a word")
    parts = next(pre_tokens(pa.array([_PROBE])))
    found = part_pieces(library, parts.distinct)
    if [i for k in parts.index for i in found[k]] != library.encode(_PROBE):
        raise ValueError("the model must put a space before texts and keep white space as it is")
    return library


def part_pieces(library: SentencePieceProcessor, parts: list[str]) -> list[list[int]]:
    """The pieces of each part of :func:`pre_tokens`. The library puts a space before
    what it encodes: it stands for the part's own, or is taken off before a line end."""
    space = library.encode("\n")[:1]
    found = library.encode([p[1:] if p[0] == " " else p for p in parts], num_threads=1)
    return [ids[p[0] != " ":] if p != " " else space for p, ids in zip(parts, found)]


def _totals(library: SentencePieceProcessor, parts: PreTokens) -> np.ndarray:
    """The number of pieces of each text."""
    kinds, texts = len(parts.distinct), len(parts.offsets) - 1
    if not kinds:
        return np.zeros(texts, np.int64)
    pieces = np.fromiter(map(len, part_pieces(library, parts.distinct)), np.int64, kinds)
    text = np.repeat(np.arange(texts), np.diff(parts.offsets))
    pairs, frequency = np.unique(text * kinds + parts.index, return_counts=True)
    return np.bincount(pairs // kinds, frequency * pieces[pairs % kinds], texts).astype(np.int64)


def with_token_count(docs: DataFrame, model: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens that the SentencePiece library gives each whole
    text, without begin and end tokens. A null text has none, like an empty one. ``model``
    is the path or address of a model file. A column named ``count_col`` is replaced.

    For some documents at a time, the pieces of every distinct pre-token are counted once.
    These counts are joined to each document's pre-token frequencies and summed.
    """
    data = read_file(model)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = piece_processor(data)
        for texts in batches:
            yield pa.array(np.concatenate([np.empty(0, np.int64), *(_totals(library, p) for p in pre_tokens(texts))]))

    return docs.withColumn(count_col, count(F.col(text_col)))
