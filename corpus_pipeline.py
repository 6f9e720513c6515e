"""From raw documents to piece ids: rate, drop near copies, mix the sources, encode.

Each stage takes (spark, docs, data_dir) and works on all that the one before
kept; its result is written as Parquet and read again for the next.  All but the
last return the columns of ``docs``, with their values, whatever their names.
Null, empty and blank texts fail the quality rules; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefold.llm.mixing import mix_documents
from changefold.llm.near_dedup import drop_near_duplicates
from changefold.llm.quality_rules import rate_documents, train_line_model
from changefold.llm.queries import PIECE_MODEL, table, tokenizer_path
from changefold.llm.sentencepiece import encode_documents
from changefold.session import job_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    model = train_line_model(docs, table(spark, data_dir, "labels"))
    # Other columns go by number meanwhile, as they may be named like those that the rating adds.
    names = ["text" if c == "text" else f"own_{i}" for i, c in enumerate(docs.columns)]
    return rate_documents(docs.toDF(*names), model).filter("kept").select(*names).toDF(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of every document in the mix."""
    return encode_documents(docs, tokenizer_path(PIECE_MODEL)).select("doc_id", "ids")


STAGES = [("quality", keep_good), ("near duplicates", keep_one_of_each), ("mixing", mix), ("encoding", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs, folder = table(spark, data_dir, "documents"), job_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
