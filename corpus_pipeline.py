"""Prepare a document corpus for training: filter, clean, de-duplicate, mix and encode.

Every stage takes (spark, docs, tables folder) and returns a DataFrame; its
result is written before the next stage reads it, so a lost executor never
costs more than one stage. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.boilerplate import drop_boilerplate
from tidemark.llm.byte_bpe import RANK_FILE, decode_ids, encode_texts
from tidemark.llm.mixing import mix_documents
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.packing import pack_texts, unpack_texts
from tidemark.llm.quality import keep_good
from tidemark.llm.scratch import written
from tidemark.session import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_good(docs)


def _whole(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs``, with each row as a whole in ``row``, where no other column can clash with it."""
    return docs.select(*columns, F.struct(*docs.columns).alias("row"))


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that much of their source repeats; ``n_chars`` follows the text."""
    cleaned = drop_boilerplate(_whole(docs, "source", "text"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    return cleaned.select(row.alias("row")).select("row.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` as number, text and row; the number tells different texts apart and follows the order of the ids.

    It is the id itself, unless some id has several texts. Rows without an id
    have no number.
    """
    rows = _whole(docs, "doc_id", "text")
    code = F.xxhash64("text")
    known = docs.filter("doc_id IS NOT NULL").select("doc_id", code.alias("code"))
    if known.groupBy("doc_id").agg(F.min("code").alias("a"), F.max("code").alias("b")).filter("a < b").isEmpty():
        return rows.withColumnRenamed("doc_id", "number")
    ordered = known.distinct().repartitionByRange("doc_id", "code").sortWithinPartitions("doc_id", "code")
    numbers = written(ordered.withColumn("number", F.monotonically_increasing_id()), "document-numbers")
    return written(rows.withColumn("code", code).join(numbers, ["doc_id", "code"], "left").select("number", "text", "row"), "numbered-documents")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest document of each near-duplicate group, and one of the rows that repeat an id and its text.

    Different texts under one id are compared like other documents. Rows
    without an id can't be told apart by it and stay.
    """
    numbered = _numbered(docs)
    groups = near_duplicates(numbered.select(F.col("number").alias("doc_id"), "text"))
    dropped = groups.filter("NOT kept").select(F.col("doc_id").alias("number")).distinct()
    left = numbered.join(written(dropped, "near-duplicates"), "number", "left_anti").select("number", "row")
    # Only rows whose number occurs again are brought together.
    repeated = written(left.groupBy("number").count().filter("number IS NOT NULL AND count > 1").select("number"), "repeated-documents")
    again = left.join(repeated, "number", "left_semi").groupBy("number").agg(F.first("row").alias("row"))
    return left.join(repeated, "number", "left_anti").unionByName(again).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights.

    Rows that share an id, or have none, get the same number of copies.
    """
    copies = mix_documents(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    packed = pack_texts(docs.select("doc_id", "text", others))
    joined = packed.join(copies.filter("copies > 0"), F.col("doc_id").eqNullSafe(F.col("id"))).select("text", "row", "copies")
    repeated = unpack_texts(joined).select("text", "row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text; ``exact`` tells that they decode to the same bytes."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    coded = decode_ids(encode_texts(docs.select("doc_id", "lang", "source", "text"), rank_file), rank_file)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", clean_lines),
    ("near-duplicates", keep_one_of_each),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
