"""The way from documents to sequences, on the smallest documents and on made-up ones."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from clickflow.llm.jobs import read


def test_stages_keep_columns_that_share_a_name_with_their_own(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = read(spark, tables, "documents").withColumns({"quality_score": F.col("doc_id") * 2, "secrets": F.lit("own")})
    good = corpus_pipeline.keep_good_documents(spark, docs, tables)
    masked = corpus_pipeline.mask_secrets(spark, good, tables)
    assert masked.columns == docs.columns
    rows = masked.collect()
    assert 0 < len(rows) < docs.count()
    assert all(r.quality_score == 2 * r.doc_id and r.secrets == "own" for r in rows)


def test_one_of_each_class_stays_and_secrets_are_masked(spark):
    # Made-up texts; the password is none.
    words = " ".join(f"word{i}" for i in range(60))
    texts = [words, words, f"{words} more", "another text about nothing with password=abcdefgh12", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "")
    found = {r.doc_id: r for r in corpus_pipeline.mask_secrets(spark, kept, "").collect()}
    assert len(found.keys() & {0, 1, 2}) == 1
    assert found[3].text == "another text about nothing with [secret]" and found[3].n_chars == 40
