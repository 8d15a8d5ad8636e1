"""Secrets in text: known shapes, and strings that look random.

Known shapes are assignments to a secret's usual names, access key ids and
long lower-case hex strings. Other long strings go through a battery of
randomness tests under the encoding that their characters suggest: are the
symbols used evenly (chi-squared), do low and high symbols alternate as by
chance (runs), and do neighbours correlate? The smallest of the three p-values,
corrected for taking three, is spread evenly for random strings and near 0 for
ordinary ones.

Short strings carry little evidence, so the limit depends on the length. All
candidates of the table are counted by encoding, length class and p-value. The
upper half of the p-values shows how many strings of a class are random, and
each class gets the lowest limit that keeps false finds under a given rate.

Positions are characters (code points), ends exclusive. NULL counts as an empty
text. Everything runs row by row except the one small count table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.session import materialize


@dataclass(frozen=True)
class Shape:
    kind: str
    pattern: str
    value_group: int
    min_length: int


SHAPES = (
    Shape("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Shape("access", r"AKIA[A-Z0-9]+", 0, 20),
    Shape("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = Shape("random", r"[A-Za-z0-9+/_-]{20,}", 0, 20)
KINDS = [s.kind for s in (*SHAPES, RANDOM)]
# Symbols of each encoding in their usual order.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "alphanumeric": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
BINS = 20
FALSE_RATE = 0.05
_SPAN = "struct<start: int, end: int, value: string>"


def spans(text: Column, shape: Shape) -> Column:
    """Array of (start, end, value) of the leftmost non-overlapping matches.

    The parts between the matches and the matches themselves give every position.
    """
    matches = F.regexp_extract_all(text, F.lit(shape.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(shape.pattern), F.lit(shape.value_group))
    found = F.arrays_zip(F.split(text, shape.pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    none = F.lit([]).cast(f"array<{_SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("out"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.length(part["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), part["value"].alias("value"))
        long_enough = F.length(part["value"]) >= shape.min_length
        return F.struct(
            end.alias("at"), F.when(long_enough, F.concat(done["out"], F.array(span))).otherwise(done["out"]).alias("out"))

    # The last gap has no match after it.
    whole = F.filter(found, lambda p: p["match"].isNotNull())
    return F.when(text.rlike(shape.pattern), F.aggregate(whole, start, step, lambda done: done["out"])).otherwise(none)


def _tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z``, to about 1e-4."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070565 * z * z * z, F.lit(700.0))))


def _total(values: Column, of) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda sum_, v: sum_ + of(v).cast("double"))


def encoding(value: Column) -> Column:
    return (F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex")
            .when(value.rlike("^[0-9A-Za-z]+$"), "alphanumeric").otherwise("base64"))


def randomness(value: Column, kind: Column) -> Column:
    """p-value of a string of 20 or more characters under uniform random symbols."""
    plain = F.when(kind == "hex", F.lower(value)).otherwise(F.translate(value, "-_", "+/"))
    alphabet = F.lit(None).cast("string")
    for name, symbols in ENCODINGS.items():
        alphabet = F.when(kind == name, symbols).otherwise(alphabet)
    size = F.length(alphabet).cast("double")
    drawn = F.transform(F.split(plain, ""), lambda c: F.instr(alphabet, c))

    def tested(x: Column) -> Column:
        n = F.size(x).cast("double")
        squares = _total(F.array_distinct(x), lambda v: F.pow(n - F.size(F.array_remove(x, v)), F.lit(2)))
        uneven = (size / n * squares - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)

        pairs = F.arrays_zip(F.slice(x, 1, F.size(x) - 1).alias("a"), F.slice(x, 2, F.size(x) - 1).alias("b"))
        high = _total(x, lambda v: v > size / 2)
        changes = 1 + _total(pairs, lambda p: (p["a"] > size / 2) != (p["b"] > size / 2))
        expected = 1 + 2 * high * (n - high) / n
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.01)))
        runs = F.abs(changes - expected) / spread

        mean = _total(x, lambda v: v) / n
        variance = F.greatest(_total(x, lambda v: F.pow(v - mean, F.lit(2))), F.lit(1e-9))
        serial = F.abs(_total(pairs, lambda p: (p["a"] - mean) * (p["b"] - mean)) / variance * F.sqrt(n) + 1 / F.sqrt(n))

        least = F.least(_tail(uneven), 2 * _tail(runs), 2 * _tail(serial))
        return 1 - F.pow(1 - F.least(least, F.lit(1.0)), F.lit(3))

    # A one-element array binds the drawn symbols, so they are computed once.
    return F.element_at(F.transform(F.array(drawn), tested), 1)


def _limits(candidates: DataFrame, false_rate: float) -> dict[str, float]:
    """Lowest accepted p-value by class; classes without an acceptable one are absent."""
    counts = candidates.groupBy("class", F.least(F.floor(F.col("p") * BINS), F.lit(BINS - 1)).alias("bin")).count()
    table: dict[str, list[int]] = {}
    for r in counts.collect():  # encodings times length classes times bins
        table.setdefault(r["class"], [0] * BINS)[r["bin"]] = r["count"]
    limits = {}
    for name, bins in table.items():
        random_per_bin = sum(bins[BINS // 2:]) / (BINS - BINS // 2)
        for low in range(BINS):
            found = sum(bins[low:])
            if found and found - random_per_bin * (BINS - low) <= false_rate * found:
                limits[name] = low / BINS
                break
    return limits


def find_secrets(docs: DataFrame, text: str = "text", false_rate: float = FALSE_RATE) -> DataFrame:
    """``docs`` without its text, with ``secrets``: (start, kind_no, end, kind), in order.

    Random strings that overlap a known shape are left out. Other columns stay;
    one named ``secrets`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    others = [c for c in docs.columns if c not in (text, "secrets")]

    def named(shape: Shape) -> Column:
        number = KINDS.index(shape.kind)
        return F.transform(spans(body, shape), lambda s: F.struct(
            s["start"].alias("start"), F.lit(number).alias("kind_no"), s["end"].alias("end"),
            F.lit(shape.kind).alias("kind")))

    def judged(s: Column) -> Column:
        kind = encoding(s["value"])
        name = F.concat_ws(":", kind, F.floor(F.log2(F.length(s["value"])) * 2).cast("string"))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), name.alias("class"),
                        randomness(s["value"], kind).alias("p"))

    scanned = materialize(docs.select(
        *others,
        F.array_sort(F.concat(*[named(s) for s in SHAPES])).alias("_known"),
        F.transform(spans(body, RANDOM), judged).alias("_candidates"),
    ), "secret_spans")
    apart = F.filter("_candidates", lambda c: ~F.exists(
        "_known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))
    limits = _limits(scanned.select(F.inline(apart)), false_rate)
    limit = F.from_json(F.lit(str(limits).replace("'", '"')), "map<string, double>")
    found = F.transform(
        F.filter(apart, lambda c: F.coalesce(c["p"] >= F.try_element_at(limit, c["class"]), F.lit(False))),
        lambda c: F.struct(c["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind_no"),
                           c["end"].alias("end"), F.lit("random").alias("kind")))
    return scanned.select(*others, F.array_sort(F.concat("_known", found)).alias("secrets"))


def span_list(secrets: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
