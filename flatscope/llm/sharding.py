"""Build shards that preserve the source mixture, using proportional stratified interleaving.

The rows of each source are ordered by a seeded hash and spaced evenly between 0 and 1. Sorting all
rows by that fraction interleaves the sources proportionally, so any contiguous range, including
any shard or shard prefix, has the same mixture as the full dataset.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatscope.llm.sampling import hashed_fraction
from flatscope.operators.joins import lookup_join
from flatscope.operators.ranking import with_row_number
from flatscope.storage.scratch import materialize
from flatscope.storage.versions import Version, publish


def assign_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add or replace the 0-based columns ``shard`` and ``slot``, the row's position within its shard.

    Shard sizes differ by at most one row. The order depends only on ``doc_id``, ``source`` and the seed.
    Both rankings use balanced range partitions, so a dominant source causes no skew. A null source is
    its own stratum. Rows with the same id, including null, each get a slot and are adjacent in their
    source's order. All columns pass through two sorts, so use ``write_shards`` for wide rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    df = df.drop("shard", "slot")
    keyed = df.select(
        F.xxhash64("source", F.col("source").isNull(), F.lit(seed)).alias("stratum"),
        F.xxhash64("doc_id", F.lit(seed)).alias("draw_id"),
        F.xxhash64(F.struct("*").cast("string")).alias("tie"),
        F.struct("*").alias("row"),
    )
    ranked = materialize(
        with_row_number(materialize(keyed), ["stratum", "draw_id", "tie"], "place")
    )
    total_rows = max(ranked.count(), 1)
    strata = materialize(
        ranked.groupBy("stratum").agg(
            F.min("place").alias("first"), F.count("*").alias("members")
        )
    )
    # Give each source its own offset; otherwise all small sources would land in the middle shard.
    fraction = (
        F.col("place") - F.col("first") + hashed_fraction(F.col("stratum"))
    ) / F.col("members")
    with_fraction = lookup_join(ranked, strata, ["stratum"], "inner").select(
        fraction.alias("fraction"), "place", "row"
    )
    interleaved = with_row_number(with_fraction, ["fraction", "place"], "position")
    sharded = interleaved.withColumn(
        "shard", F.expr(f"position * {shards} div {total_rows}")
    )
    slot = F.expr(f"position - (shard * {total_rows} + {shards - 1}) div {shards}")
    return sharded.select(
        "row.*", F.col("shard").cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(df: DataFrame, output_dir: str, shards: int, seed: int = 0) -> Version:
    """Publish the rows as Parquet partitioned by ``shard``. Reading a shard's files by name yields ``slot`` order.

    Slots are computed on row digests, so full rows are shuffled only for the join with their slots and for the write.
    """
    df = df.drop("shard", "slot")
    digest = F.sha2(F.to_json(F.struct("*")), 256).alias("digest")
    assignments = assign_shards(
        df.select("doc_id", "source", digest), shards, seed
    ).select("digest", "shard", "slot")
    payloads = df.select(digest, F.struct("*").alias("row")).dropDuplicates(["digest"])
    sharded = lookup_join(
        materialize(assignments), payloads, ["digest"], "inner"
    ).select("row.*", "shard", "slot")
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return publish(
        df.sparkSession, output_dir, ordered.write.partitionBy("shard").parquet
    )
