"""The package's operators applied to whole tables in a folder: one function a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import (
    best_fit,
    lexical_search,
    near_duplicates,
    nearest_vectors,
    packing,
    page_text,
    personal_data,
    piece_encoding,
    quality,
    secrets,
    token_counts,
)
from clickflow.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from four fifths of the labels.

    Documents whose crc32 is divisible by five are held out, so accuracy can be
    measured on them.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = quality.train(docs, labels.where(~held_out))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens under the pieces of `piece_bpe_32k.model` read as unigrams."""
    vocabulary = token_counts.read_vocabulary(piece_encoding.read_model())
    docs = read(spark, tables_dir, "documents")
    return token_counts.count_tokens(docs.select("doc_id", "text"), vocabulary)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, and digests of its ids and of the text decoded from them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = piece_encoding.encode_texts(docs, piece_encoding.read_model(), decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack(spark, read(spark, tables_dir, "documents"), packing.read_ranks())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def best_fit_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in few sequences of at most 2048 tokens, with a checksum of its ids."""
    pieces = best_fit.pack_best_fit(spark, read(spark, tables_dir, "documents"), best_fit.read_tokenizer())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item by their words."""
    docs, items = read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")
    return lexical_search.rank_documents(spark, docs, items)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and the places of the personal data in every document."""
    found = personal_data.find_personal_data(spark, read(spark, tables_dir, "documents"))

    def count(kind):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(_places(F.col("known")), 256).alias("base_sha256"),
        _places(F.array_sort(F.concat("known", "discovered"), _by_start)).alias("spans"),
    )


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of near duplicates it belongs to."""
    return near_duplicates.near_duplicate_classes(spark, read(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth id, searched among all."""
    return nearest_vectors.nearest_vectors(spark, read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and the places of the secrets in every document."""
    found = secrets.find_secrets(read(spark, tables_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != secrets.LEARNED)

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in secrets.KINDS],
        F.sha2(_places(known), 256).alias("base_sha256"),
        _places(F.col("secrets")).alias("spans"),
    )


def main_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def _places(spans):
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _by_start(a, b):
    """Orders spans by start; spans that start together keep the order of their kinds."""
    rank = F.create_map(*[F.lit(x) for i, k in enumerate((*personal_data.KINDS, "identifier")) for x in (k, i)])
    return F.signum(a["start"] * 10 + rank[a["kind"]] - b["start"] * 10 - rank[b["kind"]]).cast("int")
