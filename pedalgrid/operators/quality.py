"""Data-quality reports: contracts, cleaning loss, profiles and join checks.

Each check is one aggregation that returns a report DataFrame; raising on a
failed report is a thin layer on top (:func:`enforce`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.functions.text import present_name
from pedalgrid.functions.timefns import parse_wall_clock
from pedalgrid.session import hint_broadcast, is_small
from pedalgrid.operators.clean import TRIP_KEY, TRIP_YEARS, USER_TYPES, deduplicate


class ContractViolation(Exception):
    """A report with violations was checked in enforcing mode."""


@dataclass
class Rule:
    """One contract rule: a name, the column it checks and a violation predicate."""

    column: str
    rule: str
    violated: Column = field(repr=False)


def rule_report(df: DataFrame, rules: Sequence[Rule], unique: Sequence[str] | None = None) -> DataFrame:
    """(column_name, rule, violations, passed) for each rule, from one aggregation.

    ``unique`` adds a rule counting rows whose key occurs more than once.
    """
    wide = df.agg(*[F.count_if(r.violated).alias(f"r{i}") for i, r in enumerate(rules)])
    stack = ", ".join(f"'{r.column}', '{r.rule}', r{i}" for i, r in enumerate(rules))
    report = wide.selectExpr(f"stack({len(rules)}, {stack}) AS (column_name, rule, violations)")
    if unique:
        repeated = (
            df.groupBy(*unique).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))
            .select(F.lit(", ".join(unique)).alias("column_name"), F.lit("unique").alias("rule"),
                    F.col("violations").cast("bigint"))
        )
        report = report.unionByName(repeated)
    return report.withColumn("passed", F.col("violations") == 0)


def enforce(report: DataFrame) -> DataFrame:
    """Raise :class:`ContractViolation` when any rule in ``report`` has violations."""
    bad = report.filter(~F.col("passed")).collect()
    if bad:
        detail = ", ".join(f"{r['column_name']}/{r['rule']}={r['violations']}" for r in bad)
        raise ContractViolation(detail)
    return report


TRIP_NOT_NULL = [
    "trip_id", "trip_duration", "start_station_id", "start_time", "start_station_name",
    "end_time", "user_type",
]


def trip_contract_report(
    raw: DataFrame, user_types: Sequence[str] = USER_TYPES, years: Sequence[int] = TRIP_YEARS,
    enforcing: bool = False,
) -> DataFrame:
    """Violations of the trip contract after the missing-station drop and keep-first."""
    kept = deduplicate(raw)
    st, et = parse_wall_clock("start_time"), parse_wall_clock("end_time")
    rules = [Rule(c, "not_null", F.col(c).isNull()) for c in TRIP_NOT_NULL]
    rules += [
        Rule("user_type", "user_type_allowed", ~F.coalesce(F.col("user_type").isin(*user_types), F.lit(False))),
        Rule("start_time", "year_allowed", ~F.coalesce(F.year(st).isin(*years), F.lit(False))),
        Rule("end_time", "year_allowed", ~F.coalesce(F.year(et).isin(*years), F.lit(False))),
        Rule("start_time", "parses", st.isNull()),
        Rule("end_time", "parses", et.isNull()),
    ]
    report = rule_report(kept, rules, unique=TRIP_KEY)
    return enforce(report) if enforcing else report


def cleaning_loss(raw: DataFrame) -> DataFrame:
    """Rows, complete rows and the percentages of all rows lost to each step."""
    complete = F.col("start_station_id").isNotNull() & present_name("start_station_name")
    key = F.struct(*TRIP_KEY)
    agg = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(complete).alias("complete"),
        F.count_distinct(F.when(complete, key)).alias("_distinct"),
    )
    return agg.select(
        "rows", "complete",
        F.try_divide(100.0 * (F.col("rows") - F.col("complete")), F.col("rows")).alias("pct_missing"),
        F.try_divide(100.0 * (F.col("complete") - F.col("_distinct")), F.col("rows")).alias("pct_duplicate"),
    )


def column_profile(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Per column: Spark type, NULL count, rows, distinct non-NULL values, an example.

    Distinct counts come from one unpivot to (column, text) and a partially
    aggregated group-by, not one distinct aggregate per column. The example
    is taken from the first complete row by ``order_by``.
    """
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    long = df.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, value)")
    distinct = (
        long.filter(F.col("value").isNotNull()).distinct()
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"m_{i}") for i, c in enumerate(cols)],
        F.min_by(F.struct(*[F.col(c).cast("string").alias(c) for c in cols]),
                 F.when(complete, F.struct(*order_by))).alias("_ex"),
    )
    per_col = ", ".join(
        f"'{c}', '{types[c]}', m_{i}, CASE WHEN _ok THEN _ex.`{c}` END" for i, c in enumerate(cols)
    )
    base = counts.withColumn("_ok", F.col("_ex").isNotNull()).selectExpr(
        "rows", f"stack({len(cols)}, {per_col}) AS (column_name, data_type, missing, example)"
    )
    return base.join(distinct, "column_name", "left").select(
        "column_name", "data_type", F.col("missing").cast("bigint"), F.col("rows").cast("bigint"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"), "example",
    )


def join_consistency(joined: DataFrame) -> DataFrame:
    """After the name join: id differences, true mismatches and distinct counts."""
    diff = F.col("start_station_id") - F.col("station_id")
    agg = joined.agg(
        F.max(diff).alias("max_id_diff"),
        F.count_if(F.col("start_station_id") != F.col("station_id")).alias("mismatches"),
        F.count_distinct("start_station_id").alias("trip_ids_distinct"),
        F.count_distinct("station_id").alias("station_ids_distinct"),
    )
    return agg.withColumn(
        "reported_ok",
        F.coalesce((F.col("max_id_diff") == 0) & (F.col("trip_ids_distinct") == F.col("station_ids_distinct")),
                   F.lit(False)),
    )


def unmatched_station_names(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """Start station names no feed station carries exactly, with trip counts.

    Trips are aggregated per name first, so the anti join sees one row per name.
    """
    per_name = trips.groupBy("start_station_name").agg(
        F.count(F.lit(1)).alias("num_trips"),
        F.min("start_station_id").alias("min_station_id"),
        F.max("start_station_id").alias("max_station_id"),
    )
    names = (
        feed.select(F.col("name").alias("start_station_name"))
        .filter(F.col("start_station_name").isNotNull()).distinct().persist()
    )
    return per_name.join(hint_broadcast(names, is_small(names)), "start_station_name", "left_anti")


def late_rows(trips: DataFrame) -> DataFrame:
    """Lines filed in a file whose YYYY-MM differs from their start month."""
    file_month = F.regexp_extract("member_name", r"(\d{4}-\d{2})", 1)
    start_month = F.date_format("start_time", "yyyy-MM")
    return (
        trips.select("member_name", file_month.alias("_fm"), start_month.alias("start_month"))
        .filter(F.col("_fm") != F.col("start_month"))
        .groupBy("member_name", "start_month")
        .agg(F.count(F.lit(1)).alias("num_rows"))
    )


def header_consistency(headers: DataFrame) -> DataFrame:
    """Per file: its cleaned header and whether it equals the first file's.

    ``headers`` has ``archive_name``, ``member_name`` and the cleaned
    ``header`` array. The first file is the smallest (archive, member) pair;
    it is found by a one-row aggregate joined back on a constant key, so no
    header passes through the driver.
    """
    signed = headers.withColumn("signature", F.array_join("header", ","))
    first = signed.agg(
        F.min_by("signature", F.struct("archive_name", "member_name")).alias("first_signature")
    ).withColumn("_k", F.lit(1))
    return (
        signed.withColumn("_k", F.lit(1))
        .join(F.broadcast(first), "_k")
        .select(
            "archive_name", "member_name", "signature",
            (F.col("signature") == F.col("first_signature")).alias("same_as_first"),
        )
    )
