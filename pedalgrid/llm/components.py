"""Connected components, and comparisons within clusters of candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalgrid.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; a root is its component's smallest node.

    ``links`` has two columns of identifiers; NULLs and self-links are ignored.
    Each round ties every node's larger neighbours to its smallest one, then
    does the same among the smaller neighbours, until only stars are left.
    Minima are combined before the shuffle, so a hub is no larger than a row.
    """
    a, b = links.columns
    one_way = links.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    edges, before = materialize(one_way, "links"), None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            return edges
        before = mark
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("_least"))
        large = both.filter(F.col("root") > F.col("node")).join(least, "node").select(
            F.col("root").alias("node"), F.least("node", "_least").alias("root"))
        least = large.groupBy("node").agg(F.min("root").alias("_least"))
        small = large.join(least, "node").select(F.col("root").alias("node"), F.col("_least").alias("root"))
        edges = materialize(
            small.filter(F.col("node") != F.col("root")).unionByName(least.withColumnRenamed("_least", "root")).distinct(),
            "links")


BLOCK_ROWS = 1024


def place_in_clusters(clusters: DataFrame, sizes: DataFrame, block_size: int) -> DataFrame:
    """(node, cluster, blocks) of every node of ``clusters`` (node, root).

    ``sizes`` has the size of each node. A cluster is cut into blocks of about
    ``BLOCK_ROWS`` nodes or ``block_size`` in total.
    """
    hubs = clusters.select(F.col("root").alias("node"), "root").distinct()
    members = clusters.unionByName(hubs).join(sizes, "node")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("size") / block_size)).cast("int")
    counted = members.groupBy("root").agg(blocks.alias("blocks"))
    return materialize(members.join(counted, "root").select("node", F.col("root").alias("cluster"), "blocks"), "clusters")


def pair_blocks(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` (node, cluster, blocks, ...) once for each comparison that they take part in.

    Rows of one ``pair`` are compared in one task. Small clusters share a pair;
    of a large one, every two blocks meet once, as ``side`` 0 and 1, and each
    block meets itself as side 0. ``count`` is the number of rows.
    """
    alone = F.struct(
        F.pmod(F.xxhash64("cluster"), F.lit(count // BLOCK_ROWS + 1)).alias("at"), F.lit(-1).alias("i"), F.lit(-1).alias("j"))
    two = F.struct(F.col("cluster").alias("at"), F.least("_own", "_other").alias("i"), F.greatest("_own", "_other").alias("j"))
    return (
        rows.withColumn("_own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("pair", F.when(F.col("blocks") == 1, alone).otherwise(two))
        .withColumn("side", (F.col("_own") > F.col("_other")).cast("int"))
        .drop("_own", "_other", "blocks")
    )
