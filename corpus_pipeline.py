"""From raw documents to token ids, in stages that are each written before the next.

    spark-submit corpus_pipeline.py TABLES OUT

TABLES holds documents.parquet and labels.parquet; OUT gets the token ids.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklab.llm.jobs import tokenizer_file
from clicklab.llm.lines import drop_repeated_lines
from clicklab.llm.mixing import mix_sources
from clicklab.llm.pieces import with_pieces
from clicklab.llm.quality import fit_quality, with_quality
from clicklab.llm.set_join import near_duplicates
from clicklab.sources.scratch import Scratch
from clicklab.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, takes for good."""
    model = fit_quality(docs, read_table(spark, root, "labels"))
    return with_quality(docs, model).where("score >= 0.5").select(*COLUMNS)


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that earlier ones (nearly) repeat; those that lose all
    their text go. ``whole_text`` is the text before, where lines were dropped: a copy loses
    other lines than its original, so the next stage can only tell it by its whole text."""
    dropped = F.col("dropped_lines") > 0
    return (drop_repeated_lines(docs.withColumn("whole_text", F.col("text")))
            .where(~dropped | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.char_length("text").cast("long"))
            .select(*COLUMNS, F.when(dropped, F.col("whole_text")).alias("whole_text")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of documents linked by 80 percent of their five-word shingles, the one
    with the smallest id, a null id first; documents without words are no group.

    Groups are found among the whole texts first, then among what the dropped lines left of
    the remaining documents. Rows that repeat both id and text are one document.
    """
    scratch = Scratch(spark, "keep_one_of_near_duplicates")
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    whole_key = F.when(F.col("whole_text").isNull(), F.col("key")).otherwise(F.xxhash64("key", "whole_text"))
    texts = docs.select("key", "text").unionByName(
        docs.where("whole_text is not null").select(whole_key.alias("key"), F.col("whole_text").alias("text")))
    groups = scratch.keep(near_duplicates(texts, id_col="key", width=5, percent=80)
                          .groupBy("key").agg(F.min("component_id").alias("left_group")), "groups")
    kept = (docs.select("doc_id", "key", whole_key.alias("whole_key")).distinct()
                .join(groups, "key")
                .join(groups.toDF("whole_key", "whole_group"), "whole_key")
                .groupBy("whole_group").agg(F.min(F.struct("doc_id", "key", "left_group")).alias("d"))
                .groupBy("d.left_group").agg(F.min(F.struct("d.doc_id", "d.key")).alias("d"))
                .select("d.key"))
    return docs.join(kept, "key", "left_semi").dropDuplicates(["key"]).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The sources mixed to their target weights: a document once for each time it is taken."""
    mixed = mix_sources(docs).where("mix.taken > 0")
    times = F.array_repeat(F.lit(1), (F.col("mix.taken") / F.col("mix.size")).cast("int"))
    return mixed.withColumn("time", F.explode(times)).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' SentencePiece ids."""
    return (with_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
            .select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mixing", mix),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``; each reads what the one before wrote."""
    scratch, docs = Scratch(spark, "corpus_pipeline"), read_table(spark, root, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, root), f"stage-{k}")
        scratch.drop(f"stage-{k - 1}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
