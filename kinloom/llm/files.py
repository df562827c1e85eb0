"""Binary files in shared storage, written and read by tasks with range requests."""

from __future__ import annotations

import re

import pyarrow.fs as pafs
from pyspark.sql import SparkSession


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a URI such as file:/data/x, s3://bucket/x, s3a://bucket/x or hdfs://host/x."""
    return pafs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^(file:)?/+", "file:///", uri)))


def make_folder(uri: str) -> str:
    store, path = open_store(uri)
    store.create_dir(path)
    return uri


def read_range(store: pafs.FileSystem, path: str, start: int, length: int) -> bytes:
    with store.open_input_file(path) as source:
        return source.read_at(length, start)


def read_file(spark: SparkSession, path: str) -> bytes:
    """A small file, such as a tokenizer's model, by any path Spark can read."""
    return bytes(spark.read.format("binaryFile").load(path if ":" in path else f"file://{path}").first().content)
