"""Records of a paged civic record service, read from its landed JSON answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANSWER = "success boolean, result struct<records: array<map<string, string>>>"
# Field of the service, new column name and type.
RACK_COLUMNS = [
    ("_id", "id", "bigint"),
    ("Street Address", "address", "string"),
    ("Rack Type", "rack_type", "string"),
    ("Spaces", "spaces", "bigint"),
    ("Installed On", "installed_on", "date"),
]


def record_feed_scan(pages: DataFrame, columns: Sequence[tuple[str, str, str]] = RACK_COLUMNS) -> DataFrame:
    """One row per record of all successful answers in ``pages`` (page_id, body).

    The first of ``columns`` identifies a record. The version on the last page
    counts as a whole: a field that it leaves out is NULL, whatever earlier
    pages say. Failed, malformed and empty answers add nothing, and neither do
    records without an identifier. A date is read from the first ten characters.
    """
    answers = pages.select("page_id", F.from_json("body", ANSWER).alias("answer")).filter("answer.success")
    records = answers.select("page_id", F.explode("answer.result.records").alias("record"))

    def typed(field: str, name: str, kind: str):
        text = F.try_element_at("record", F.lit(field))
        return (F.substring(text, 1, 10) if kind == "date" else text).try_cast(kind).alias(name)

    names = [name for _, name, _ in columns]
    rows = records.select("page_id", *[typed(*c) for c in columns]).filter(F.col(names[0]).isNotNull())
    last = rows.groupBy(names[0]).agg(F.max_by(F.struct(*names), "page_id").alias("last"))
    return last.select("last.*")
