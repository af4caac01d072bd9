"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longer texts are not used for training.
TEXT_BYTES = 1 << 16


def sampled_ids(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` distinct non-null ``doc_id`` values, the same ones on every run.

    Ids are ordered by a hash, so the sample doesn't depend on row order. Only
    ids move, never texts.
    """
    ids = rows.where("doc_id is not null").select("doc_id").distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def sampled_rows(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """``doc_id, text, lang`` and the columns of ``chosen`` for its few ids, small enough to collect.

    One text for each id, however many rows have it, and none longer than ``TEXT_BYTES``.
    """
    texts = documents.where(F.octet_length("text") <= TEXT_BYTES).select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
    others = [name for name in chosen.columns if name != "doc_id"]
    return texts.groupBy("doc_id", *others).agg(F.min(F.struct("text", "lang")).alias("_row")).select("doc_id", *others, "_row.*")


def held_back(folds: int, fold: int) -> Column:
    """True for the rows of one hash fold of ``doc_id``, kept out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))
