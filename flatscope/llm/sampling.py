"""Deterministic sampling of classifier training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatscope.operators.joins import lookup_join
from flatscope.storage.scratch import materialize

_FRACTION_BITS = 53


def in_fold(doc_id: Column, fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. A null id is in no fold."""
    return (F.crc32(doc_id.cast("string")) % num_folds).eqNullSafe(fold)


def hashed_fraction(*keys: Column) -> Column:
    """Hash the keys to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - _FRACTION_BITS) / float(
        1 << _FRACTION_BITS
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, strata: Column | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` rows of ``labels`` (doc_id, label) and join each to its document's full ``text``.

    The sample is uniform, or balanced across ``strata`` as far as their sizes allow. The same holds
    for any prefix of it in ``draw`` order. Rows without an id, label or matching document are dropped,
    duplicate rows count once, and an id with several texts uses the minimum one.
    """
    valid_labels = (
        labels.where(F.col("label").isNotNull())
        .select(
            "doc_id", "label", (F.lit(0) if strata is None else strata).alias("stratum")
        )
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    valid_labels = materialize(valid_labels)
    stratum_sizes = materialize(valid_labels.groupBy("stratum").count())
    # ``draw`` estimates a row's rank in its randomly ordered stratum, so filtering on it leaves few rows to sort.
    sampled_labels = (
        lookup_join(valid_labels, stratum_sizes, ["stratum"], "inner")
        .select(
            "doc_id",
            "label",
            (hashed_fraction(F.col("doc_id")) * F.col("count")).alias("draw"),
        )
        .where(F.col("draw") < 2 * max_rows)
        .orderBy("draw", "doc_id", "label")
        .limit(max_rows)
    )
    with_text = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return materialize(
        with_text.groupBy("doc_id", "label", "draw").agg(F.min("text").alias("text"))
    )
