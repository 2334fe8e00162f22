"""From raw documents to packed training sequences.

Documents of low quality go, one document of each class of near duplicates stays, secrets
are masked, and what is left is tokenized and packed.  Each stage's result is written and
read again before the next one begins, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import near_duplicates, packing, quality, secrets
from clickflow.llm.jobs import read
from clickflow.session import new_run_dir

LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below `LEAST_QUALITY`."""
    model = quality.train(docs, read(spark, sf_dir, "labels"))
    own = docs.withColumnRenamed("quality_score", "_own")  # a column that the documents may have brought along
    return quality.score_quality(own, model).where(F.col("quality_score") >= LEAST_QUALITY).drop("quality_score").withColumnRenamed("_own", "quality_score").select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates; of repeated rows one stays."""
    # Ids may repeat with other texts, so the text is part of a document's key.
    keyed = docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text")))
    classes = near_duplicates.near_duplicate_classes(spark, keyed, key_col="_key")
    first = classes.where("is_first").select("_key")
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts; all documents stay."""
    found = secrets.find_secrets(docs.withColumnRenamed("secrets", "_own"), keep_text=True)
    text = secrets.masked(F.col("text"), F.col("secrets"))
    changed = found.withColumns({"text": text, "_changed": F.size("secrets") > 0})
    n_chars = F.when(F.col("_changed"), F.length("text").cast("long")).otherwise(F.col("n_chars"))
    masked = changed.withColumn("n_chars", n_chars).drop("secrets").withColumnRenamed("_own", "secrets")
    return masked.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048."""
    return packing.pack(spark, docs, packing.read_ranks())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"pipeline_{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
