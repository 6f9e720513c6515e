"""Jobs over a data folder: each applies one corpus operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.llm.clustering import cluster_vectors
from changefold.llm.html_text import extract_text, fit_weights
from changefold.llm.license_scan import scan_licenses
from changefold.llm.manifest import dataset_manifest, proof_root, row_digest
from changefold.llm.mixing import mixed_sizes
from changefold.llm.near_dedup import near_duplicates
from changefold.llm.packing import pack_documents
from changefold.llm.quality_rules import rate_documents, train_line_model
from changefold.llm.sentencepiece import encode_documents
from changefold.llm.sharding import shard_documents
from changefold.llm.token_files import describe_token_files, write_token_files
from changefold.llm.url_filter import filter_urls
from changefold.llm.vector_search import top_neighbours
from changefold.session import job_dir

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources at fixed weights takes from each document."""
    return mixed_sizes(table(spark, data_dir, "documents"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page's URL."""
    return filter_urls(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score"
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, with shards near equal in bytes."""
    return shard_documents(table(spark, data_dir, "documents"), job_dir(spark, "slot-map")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files; what the files hold of each document."""
    path = job_dir(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER), path)
    return describe_token_files(spark, path)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector, on components in steps of 1/256."""
    def steps(x: Column) -> Column:
        finite = ~F.isnan(x) & (F.abs(x) < float("inf"))  # floor() would turn others into numbers
        return F.when(finite, F.floor(x.cast("double") * 256).cast("double"))

    vectors = table(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", steps).alias("values")
    )
    return top_neighbours(vectors, F.col("vec_id") % 50 == 0)


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names, and where its license phrases stand."""
    scanned = scan_licenses(table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.array_distinct(F.transform("phrases", lambda p: p["label"]))
    starts = F.transform("phrases", lambda p: p["first"].cast("long"))
    labels = F.array_union(base, F.transform("detections", lambda d: d["label"]))
    sure = F.array_max(F.transform(F.concat("phrases", "detections"), lambda d: d["sure"]))
    return scanned.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"), F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.coalesce(sure, F.lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, data_dir, "pages")
    return extract_text(pages, fit_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, and a digest of the text they decode to."""
    return encode_documents(table(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document, and whether its lines read like content."""
    documents = table(spark, data_dir, "documents")
    model = train_line_model(documents, table(spark, data_dir, "labels"))
    return rate_documents(documents.select("doc_id", "text"), model).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), words=3, similarity=85)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of a document in the training windows of 2048 ids: its place and a checksum of its ids."""
    packed = pack_documents(table(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER), capacity=2048)
    pieces = packed.select("sequence_id", "ids", F.explode("pieces").alias("piece"))
    first, size = (4 * F.col("piece.offset") + 1).cast("int"), (4 * F.col("piece.length")).cast("int")
    return pieces.select(
        "piece.doc_id", "piece.start", "piece.length", F.crc32(F.substring("ids", first, size)).alias("ids_crc32"),
        "piece.doc_tokens", "sequence_id", "piece.offset",
    )


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster after five rounds around 40 centroids, started from a fixed draw of vectors."""
    draw = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found = cluster_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding", draw, clusters=40, rounds=5)
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.withColumn("centroid_sha256", F.sha2(components, 256)).drop("centroid")


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the manifest, and whether a copy that lost line breaks still passes.

    The copy is made up: about half of the documents lose their line breaks in it.
    """
    documents = table(spark, data_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    copied = row_digest(*[F.col(c) for c in columns[:-1]], F.replace("text", F.lit("\n"), F.lit("")))
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    seen = F.when(changed, copied).otherwise(row_digest(*map(F.col, columns)))
    found = dataset_manifest(documents, columns, "source", "doc_id", kept={"seen": seen})
    beside = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    found = found.withColumn("proof_sha256", F.sha2(beside, 256)).withColumn("folded_root", proof_root(F.col("seen"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
