"""Token files: an exact round trip against the tokenizer on whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clicklab.llm.token_files import read_token_index, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, id string, uri string, start string"


def expected(rows):
    tokenizer, start, out = Tokenizer.from_file(TOKENIZER), 0, []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        out.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


@pytest.mark.parametrize("sequences", [256, 1])
def test_round_trip(spark, tmp_path, sequences):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    rows += [(10**6, None), (10**6 + 1, ""), (10**6 + 2, "#tag # a<|endoftext|>b <|startoftext|> it's\tA\r\n　B  \x1cc"),
             (10**6 + 3, "Σας ΟΔΟΣ é ́x ǅ 12345"), (10**6 + 4, "x" * 9000), (10**6 + 4, "x"), (None, "no id")]
    table = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    files = write_token_files(table, f"file://{tmp_path}/tokens", TOKENIZER, 2, files=5, batch_sequences=sequences)
    got = read_token_index(spark, files).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected(rows)
    with pa.memory_map(files.first().uri.removeprefix("file://")) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    assert batch.column("input_ids").type == pa.list_(pa.uint16(), 2048)
    assert batch.column("mask").type == pa.list_(pa.bool_(), 2048)


def test_empty_table(spark, tmp_path):
    files = write_token_files(spark.createDataFrame([], SCHEMA), f"file://{tmp_path}/none", TOKENIZER, 2)
    assert read_token_index(spark, files).count() == 0
