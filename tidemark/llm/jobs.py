"""Runnable corpus jobs over a folder of tables, one per operator."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import mixing, url_filter, vector_search
from tidemark.llm.language import fit_language_model, identify_language
from tidemark.llm.licenses import find_licenses
from tidemark.llm.near_duplicates import near_duplicate_classes
from tidemark.llm.packing import pack_documents
from tidemark.llm.repeated_text import remove_repeats
from tidemark.llm.toxicity import fit_toxicity_index, score_toxicity
from tidemark.llm.vector_codes import encode_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in all documents."""
    return find_licenses(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents placed in training sequences."""
    return pack_documents(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document, and which document of each class to keep."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by prefix rules and the list of spam hosts."""
    pages = _table(spark, folder, "pages")
    return url_filter.judge_urls(pages, url_filter.spam_hosts(pages))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors, on quantised components."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", vector_search.quantised("embedding").alias("vector"))
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    index = fit_toxicity_index(docs, labels.where(~_held_out(3, 1)))
    scored = score_toxicity(docs.select("doc_id", "text"), index)
    return scored.select(
        "doc_id",
        _held_out(3, 1).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
        "evidence",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = fit_language_model(docs.where(~_held_out(4, 2)))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def mixture_sample(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its cell's sampling rate and whether it is sampled."""
    docs, axes = _table(spark, folder, "documents"), mixing.default_axes()
    cells = mixing.token_cells(docs, axes)
    rates = mixing.sampling_rates(cells, mixing.flattened_targets(cells, list(axes)))
    return mixing.sample_mixture(docs, rates, axes).select("doc_id", "source", "lang", "rate", "sampled")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen-byte codes of all vectors, with each one's error and that of all vectors of its label."""
    vectors = _table(spark, folder, "embeddings").withColumn("vector", vector_search.quantised("embedding"))
    codes, books = encode_vectors(vectors.select("vec_id", "label", "vector"))
    codes = codes.checkpoint()
    totals = codes.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(totals, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    cut = remove_repeats(_table(spark, folder, "documents"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
