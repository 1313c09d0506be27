"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard has many points on a ring. A row's key falls into one of a fixed number of
cells of the ring, and a cell belongs to the next shard clockwise that still has room, so
what overflows a full shard continues to the one after it. Only the cells' sizes are
needed to settle that: a small table, whatever the number of rows. Adding a shard moves
the cells it takes and those that overflowed around it, not the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidemark.llm.tables import stored
from tidemark.sources.tables import read_table

SHARDS = 40
POINTS_PER_SHARD = 32
#: Equal parts of the ring. Their number must stay when shards are added; use at least 100 per shard.
CELLS = 8192
ROW_BYTES = 16
_RING = 1 << 32


def _clockwise_shards(cell, n_shards: int, n_cells: int):
    """All shards in the order in which their points follow the start of `cell` on the ring."""
    distance = lambda shard, point: F.pmod(F.xxhash64(shard, point) - cell * (_RING // n_cells), F.lit(_RING))
    nearest = lambda shard: F.array_min(
        F.transform(F.sequence(F.lit(0), F.lit(POINTS_PER_SHARD - 1)), lambda point: distance(shard, point)))
    shards = F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda shard: F.struct(nearest(shard).alias("after"), shard.alias("shard")))
    return F.transform(F.array_sort(shards), lambda x: x["shard"])


def cell_shards(cells: DataFrame, n_shards: int, n_cells: int) -> DataFrame:
    """Settle the shard of every cell: `cell`, `shard` for input `cell`, `n_bytes`.

    Every shard first takes the cells that reach it first, in a fixed order, until it is
    full, which is at its even share of all bytes. The few that overflow continue clockwise,
    largest first, so that they displace no other cell. If no shard has room for a cell, the
    emptiest one takes it.
    """
    full = F.sum("n_bytes").over(Window.partitionBy(F.lit(0))) / n_shards
    routed = cells.select("cell", "n_bytes", _clockwise_shards(F.col("cell"), n_shards, n_cells).alias("route"), full.alias("full"))
    reached = Window.partitionBy(F.element_at("route", 1)).orderBy(F.xxhash64("cell"), "cell").rowsBetween(Window.unboundedPreceding, 0)
    routed = stored(routed.withColumn("fits", F.sum("n_bytes").over(reached) <= F.col("full")), "ring_routes")
    settled = routed.where("fits").select("cell", F.element_at("route", 1).alias("shard"), "n_bytes")

    held = F.collect_list(F.when(F.col("fits"), F.struct(F.element_at("route", 1).alias("shard"), "n_bytes")))
    overflow = F.collect_list(F.when(~F.col("fits"), F.struct((-F.col("n_bytes")).alias("claim"), "cell", "route")))
    rest = routed.agg(held.alias("held"), F.array_sort(overflow).alias("cells"), F.max("full").alias("full"))
    none = F.lit(0).cast("long")
    loads = F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda shard: F.aggregate(
        "held", none, lambda total, x: total + F.when(x["shard"] == shard, x["n_bytes"]).otherwise(none)))

    def place(state, cell):
        loads, size = state["loads"], -cell["claim"]
        room = F.filter(cell["route"], lambda shard: F.get(loads, shard) + size <= F.col("full"))
        emptiest = (F.array_position(loads, F.array_min(loads)) - 1).cast("int")
        chosen = F.array(F.coalesce(F.get(room, F.lit(0)), emptiest))
        return F.element_at(F.transform(chosen, lambda shard: F.struct(
            F.transform(loads, lambda load, i: F.when(i == shard, load + size).otherwise(load)).alias("loads"),
            F.concat(state["shards"], F.array(shard)).alias("shards"))), 1)

    start = F.struct(F.col("loads"), F.array().cast("array<int>").alias("shards"))
    rest = rest.withColumn("loads", loads).withColumn("shards", F.aggregate("cells", start, place)["shards"])
    placed = rest.select(F.inline(F.arrays_zip(F.transform("cells", lambda x: x["cell"]).alias("cell"), F.col("shards").alias("shard"))))
    return settled.select("cell", "shard").union(placed)


def assign_shards(documents: DataFrame, n_shards: int = SHARDS, n_cells: int = CELLS) -> DataFrame:
    """Assign every row to a shard so that all shards hold nearly the same number of bytes.

    Returns `document` (the whole input row), `size` (UTF-8 bytes of `text` plus 16),
    `shard` from 0 and `slot`, the row's place within its shard, without gaps from 0. A null
    text has no bytes. Rows that share a `doc_id` stay together, and so do those without one.
    """
    sized = documents.select(
        F.struct("*").alias("document"),
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES).alias("size"),
        F.pmod(F.xxhash64("doc_id"), F.lit(n_cells)).alias("cell"),
    )
    cells = stored(sized.groupBy("cell").agg(F.sum("size").alias("n_bytes"), F.count("*").alias("n_rows")), "ring_cells")
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(
        cells.join(cell_shards(cells, n_shards, n_cells), "cell")
        .select("cell", "shard", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("first_slot")),
        "cell_shards",
    )
    within = Window.partitionBy("cell").orderBy("document.doc_id")
    # The map of cells has a row per cell at most, so its size depends on the parameters alone.
    return sized.withColumn("place", F.row_number().over(within) - 1).join(F.broadcast(placed), "cell").select(
        "document", "size", "shard", (F.col("first_slot") + F.col("place")).alias("slot"))


def run_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of the `documents` table, balanced by bytes."""
    placed = assign_shards(read_table(spark, tables_dir, "documents").withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))))
    return placed.select(
        "document.doc_id", "size", "document.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
