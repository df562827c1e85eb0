"""Jobs over a folder of corpus tables: ``(spark, folder) -> DataFrame`` with one row per document or page."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinloom.llm import bm25_search, byte_pair_tokens, curve_search, near_duplicates, quality_model, repeated_passages, source_mix
from kinloom.llm import text_outliers, token_alignment, token_files, tree_shards, web_archive, whitening
from kinloom.llm.files import read_file
from kinloom.llm.tables import read
from kinloom.llm.vectors import usable_vectors
from kinloom.session import scratch_path


def byte_pair_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every text with a byte-level BPE vocabulary, decode it again, and give digests of both."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_pair_tokens.load_ranks(spark, path)
    encoded = byte_pair_tokens.encode(read(spark, folder, "documents"), ranks)
    digests = encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return byte_pair_tokens.decode(digests, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix_by_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    return source_mix.mix_sources(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "sources")


def _held_out() -> Column:
    """A quarter of all ids, whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def trained_quality_model(spark: SparkSession, folder: str) -> quality_model.ByteNetwork:
    """The quality network, fitted on the folder's labelled documents that are not held out."""
    labels = read(spark, folder, "labels").where(~_held_out())
    return quality_model.train_quality_model(read(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a network that has not seen the held-out labels."""
    documents = read(spark, folder, "documents")
    return quality_model.score_quality(documents.select("doc_id", "text"), trained_quality_model(spark, folder)).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and where they were."""
    return repeated_passages.drop_repeated_passages(read(spark, folder, "documents")).select(
        "doc_id", "removed_words", "removed", "text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicate documents of each document, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), percent=85)


def outlier_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it passes the plain and the multivariate rules."""
    return text_outliers.reject_outliers(read(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shards of near-equal bytes over language and length, with each document's place in its shard."""
    found = tree_shards.shard_by_tree(read(spark, folder, "documents"), ["lang", "n_chars"], shards=shards)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Write all pages to indexed archives, look every page up again, and give what its record says."""
    archive = archive or scratch_path(spark, "archive")
    pages = read(spark, folder, "pages")
    index = web_archive.write_index(web_archive.write_archives(pages, f"{archive}/records"), f"{archive}/index")
    found = web_archive.look_up(pages, index, f"{archive}/index")
    return web_archive.read_records(found, f"{archive}/records").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_file_contents(spark: SparkSession, folder: str, target: str | None = None, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents' token ids to files in order of their ids, and sum up what the files hold."""
    target = target or scratch_path(spark, "tokens")
    definition = token_files.read_text_file(spark, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    files = token_files.write_token_files(read(spark, folder, "documents"), target, definition, end_id)
    return token_files.read_token_files(files, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches, by BM25 over all documents, for every document whose id is divisible by 20."""
    documents = read(spark, folder, "documents")
    return bm25_search.search(documents, documents.where("doc_id % 20 = 0"))


def whitened_vectors(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """Every embedding on the principal axes of all embeddings, scaled to unit variance, one row per axis.

    Entries are rounded down to 64ths and shifted above zero first, so that sums are exact in whole numbers.
    """
    whole = F.transform("vector", lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000)
    found = whitening.whiten(usable_vectors(read(spark, folder, "embeddings")).withColumn("vector", whole), components)
    return found.select("*", F.posexplode("whitened").alias("_axis", "_value")).select(
        F.col("id").alias("vec_id"), (F.col("_axis") + 1).alias("component"), "n", "deviation", F.col("_value").alias("whitened"),
        F.get("explained", "_axis").alias("explained"), "identity_error")


def token_links(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary correspond in every document."""
    path = vocabularies or os.environ["TOKENIZER_DIR"]
    first = token_alignment.byte_level_tokens(read_file(spark, os.path.join(path, "byte_bpe_50k.json")))
    digest = lambda groups: hashlib.sha256(groups).hexdigest()
    return token_alignment.align_tokenizers(read(spark, folder, "documents"), first, read_file(spark, os.path.join(path, "piece_bpe_32k.model")),
                                            groups_as=digest).withColumnRenamed("groups", "groups_sha256")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings found for every embedding whose id is divisible by 100."""
    return curve_search.nearest(usable_vectors(read(spark, folder, "embeddings")), "id % 100 = 0")
