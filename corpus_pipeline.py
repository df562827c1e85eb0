"""From raw documents to token ids: quality filter, deduplication, source mix, encoding.

Each stage takes the documents that the stage before it kept and returns documents with the same
columns; the last one returns token ids. ``run`` writes every stage's result as Parquet to the
session's checkpoint folder and reads it back for the next one, so a lost executor repeats part of one
stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.llm.byte_pair_tokens import encode, load_ranks
from kinloom.llm.jobs import trained_quality_model
from kinloom.llm.near_duplicates import near_duplicates
from kinloom.llm.quality_model import score_quality
from kinloom.llm.repeated_passages import drop_repeated_passages
from kinloom.llm.source_mix import mix_sources
from kinloom.llm.tables import read
from kinloom.session import written

MIN_QUALITY = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network takes for junk."""
    scored = score_quality(docs, trained_quality_model(spark, sf_dir), to="_quality")
    return scored.where(F.col("_quality") >= MIN_QUALITY).drop("_quality")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    extra = near_duplicates(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(written(extra, "extra"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    cut = drop_repeated_passages(docs).where("removed_words = 0 or trim(text) <> ''")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's target number of words; a document taken twice is there twice.

    Copies are counted by row, so documents without an id take part, and those that share one are taken each for itself.
    """
    taken = mix_sources(docs, whole=True).where("taken > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int")))).select("document.*")


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts with the byte-level vocabulary in TOKENIZER_DIR."""
    return encode(docs, load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; (doc_id, n_tokens, ids) per document of the mix."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
