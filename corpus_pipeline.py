"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept and is written before the next begins,
so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import mixing
from tidemark.llm.language import fit_language_model, identify_language
from tidemark.llm.near_duplicates import near_duplicate_classes
from tidemark.llm.packing import pack_documents
from tidemark.llm.toxicity import fit_toxicity_index, score_toxicity
from tidemark.session import scratch_path

#: Texts whose best language has a smaller share than this are rejected.
LEAST_LANGUAGE_SHARE = 0.3
#: Texts at least this likely toxic are rejected.
TOXIC = 0.7


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject texts without letters or without a leading language; fill in missing languages."""
    found = identify_language(docs, fit_language_model(docs))
    kept = found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_LANGUAGE_SHARE))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject texts that the nearest labelled examples mark as toxic."""
    index = fit_toxicity_index(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, index).where(F.col("toxicity") < TOXIC).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class; rows without an id stay."""
    kept = near_duplicate_classes(docs).where("kept").select("doc_id")
    unique = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return unique.unionByName(docs.where("doc_id IS NULL"))


def sample_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their target shares of tokens."""
    axes = mixing.default_axes()
    cells = mixing.token_cells(docs, axes)
    rates = mixing.sampling_rates(cells, mixing.flattened_targets(cells, list(axes)))
    return mixing.sample_mixture(docs, rates, axes).where("sampled").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_class),
    ("mixing", sample_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written in the shared work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
