import pytest
from pyspark.sql import functions as F

from kinloom.functions.text import clean_digits, clean_text, surrogate_key


def test_clean_text_trims_unicode_space_and_lowercases(spark):
    # made-up values with tabs, line breaks and no-break spaces
    rows = [(" \tAnn@X.COM \n",), (" Zoë  Müller ",), ("   ",), ("",), (None,), ("ÉCOLE",)]
    df = spark.createDataFrame(rows, "s string").select(clean_text("s").alias("t"))
    assert [r.t for r in df.collect()] == ["ann@x.com", "zoë  müller", "", "", None, "école"]


def test_clean_text_is_idempotent(spark):
    df = spark.createDataFrame([(" A b ",), ("\tX\n",)], "s string")
    once = df.select(clean_text("s").alias("s"))
    twice = once.select(clean_text("s").alias("s"))
    assert once.collect() == twice.collect()


def test_clean_digits(spark):
    rows = [("(02) 9876-5432",), ("+61 412 345 678",), ("n/a",), ("",), (None,), ("٣4",)]
    df = spark.createDataFrame(rows, "s string").select(clean_digits("s").alias("d"))
    assert [r.d for r in df.collect()] == ["0298765432", "61412345678", None, None, None, "4"]


def test_surrogate_key_is_lower_hex_md5_of_pipe_joined_text(spark):
    import hashlib

    df = spark.createDataFrame([("b", "c", "l"), ("b", "c", None)], "b string, c string, l string")
    got = [r.k for r in df.select(surrogate_key("b", "c", F.coalesce("l", F.lit(""))).alias("k")).collect()]
    assert got == [hashlib.md5(b"b|c|l").hexdigest(), hashlib.md5(b"b|c|").hexdigest()]
