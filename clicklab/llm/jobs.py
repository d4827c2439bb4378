"""Jobs over a folder of text tables: each reads its whole table and reports per row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab.llm.alignment import align_tokens
from clicklab.llm.exact import exact_duplicates
from clicklab.llm.lines import drop_repeated_lines
from clicklab.llm.mixing import mix_sources
from clicklab.llm.periodic import strongest_run, with_periodic_runs
from clicklab.llm.pieces import with_round_trip
from clicklab.llm.quality import fit_quality, with_quality
from clicklab.llm.set_join import near_duplicates
from clicklab.llm.shards import balanced_shards
from clicklab.llm.token_counts import with_token_count
from clicklab.llm.token_files import read_token_index, write_token_files
from clicklab.llm.vectors import near_duplicate_vectors
from clicklab.llm.warc import read_captures, write_warc
from clicklab.sources.scratch import work_dir
from clicklab.sources.tables import read_table

END_ID = 2
CONTEXT_TOKENS = 4096                # what a model reads at once


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for quality. A third of the ids, by CRC-32, is held out: the
    model never sees their labels, so they show how well it does on new texts."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", "quality")
    return (with_quality(docs, fit_quality(docs, labels))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), width=4, percent=85)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the lines taken out that an earlier line (nearly) equals."""
    return drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return mix_sources(read_table(spark, root, "documents").select("doc_id", "text", "source")).select("doc_id", "mix.*")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives and report what the archives hold of each page."""
    archives = write_warc(read_table(spark, root, "pages"), work_dir(spark, "warc"))
    return read_captures(spark, archives, payload=False).select(
        "page_id", "response.payload_bytes", "response.payload_digest", F.col("response.type").alias("record_type"),
        F.col("response.refers_to_page").alias("refers_to"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they spell its text again."""
    model = tokenizer_file("piece_bpe_32k.model")
    return (with_round_trip(read_table(spark, root, "documents").select("doc_id", "text"), model, back_col="back")
            .select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
                    (F.col("back") == F.coalesce("text", F.lit(""))).alias("round_trip")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into eight shards with near equal bytes."""
    return balanced_shards(read_table(spark, root, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to Arrow files and report what these hold of
    each document."""
    files = write_token_files(read_table(spark, root, "documents"), f"{work_dir(spark, 'tokens')}",
                              tokenizer_file("word_bpe_49k.json"), END_ID)
    return read_token_index(spark, files).withColumnRenamed("id", "doc_id")


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal texts; the one with the largest id stays."""
    return exact_duplicates(read_table(spark, root, "documents"))


def document_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs its words have, the strongest of them, and
    digests of all runs (a line each) and of the text without the repetitions."""
    lines = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", *(run[k].cast("string") for k in ("start", "length", "period"))), F.lit("\n"))), "")
    return (with_periodic_runs(docs.select("doc_id", "text"))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), strongest_run("runs").alias("run"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "run.start", "run.length", "run.period",
                    F.expr("1000 * run.length div run.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The number of SentencePiece tokens of every document, and whether they are more than
    a model reads at once."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_token_count(docs, tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return align_tokens(
        read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"),
        groups_as=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"), "n_group_links")
