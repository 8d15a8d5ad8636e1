"""Complete and update the station ids and names on trip lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.functions.text import present_name
from pedalgrid.session import broadcast_if_small, materialize

ENDS = ("start", "end")


def _present(name: str) -> Column:
    return F.when(present_name(name), F.col(name))


def seen_pairs(lines: DataFrame) -> DataFrame:
    """(id, name, n): how often a trip end carries both, starts and ends together."""
    ends = F.array(*[
        F.struct(F.col(f"{e}_station_id").alias("id"), _present(f"{e}_station_name").alias("name")) for e in ENDS])
    return lines.select(F.inline(ends)).filter("id IS NOT NULL AND name IS NOT NULL").groupBy("id", "name").agg(
        F.count(F.lit(1)).alias("n"))


def repair_stations(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """``lines`` with the station id and name of both ends repaired; every line stays.

    A missing id becomes the one most often seen with the name (ties: the
    smallest). The name is then the one that ``stations`` (station_id, name)
    gives for the id, else the line's own, else the one most often seen with the
    id (ties: the first by code point). An id on the line never changes.
    """
    pairs = materialize(seen_pairs(lines), "station_pairs")
    ids = materialize(pairs.groupBy("name").agg(
        F.min_by("id", F.struct(-F.col("n"), F.col("id"))).alias("usual_id")), "usual_ids")
    listed = stations.select(F.col("station_id").alias("id"), _present("name").alias("name")).filter(
        "id IS NOT NULL").groupBy("id").agg(F.min("name").alias("listed_name"))
    seen = pairs.groupBy("id").agg(F.min_by("name", F.struct(-F.col("n"), F.col("name"))).alias("usual_name"))
    names = materialize(listed.join(seen, "id", "full"), "usual_names")
    ids, names, out = broadcast_if_small(ids), broadcast_if_small(names), lines
    for end in ENDS:
        own_id, own_name = f"{end}_station_id", f"{end}_station_name"
        out = out.withColumn(own_name, _present(own_name))
        out = out.join(ids.withColumnRenamed("name", own_name), own_name, "left").withColumn(
            own_id, F.coalesce(own_id, "usual_id")).drop("usual_id")
        out = out.join(names.withColumnRenamed("id", own_id), own_id, "left").withColumn(
            own_name, F.coalesce("listed_name", own_name, "usual_name")).drop("listed_name", "usual_name")
    return out.select(*lines.columns)
