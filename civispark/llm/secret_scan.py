"""Secret scan with linking of credentials that come in several parts.

Three strong patterns count wherever they occur: assignments to secret-like names,
access identifiers, and long hexadecimal runs. Weak candidates - account names,
short or unnamed secret values, service addresses - are common in clean text, so
they count only near the parts that complete them:

* an account name or a weak secret value needs the other one, or a strong part in
  its place, within ``REACH`` characters of the same document;
* a service address needs both an identifier and a secret.

The distance is that between the end of one part and the start of the next; parts
that overlap are one piece of text and do not complete each other. The parts are
joined on intervals: positions are cut into bins as wide as the reach, and each bin
holds only the first and last place of each role. That is exact, and rows grow with
the number of parts, not with their pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civispark.llm.workspace import stored

REACH = 200
ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Pattern, role, and whether it needs company; in the order that breaks ties of position.
KINDS = {
    "assign": (ASSIGNMENT, "secret", False),
    "access": (r"AKIA[A-Z0-9]{14,}", "identifier", False),
    "hex": (r"[0-9a-f]{16,}", "secret", False),
    "account": (r"""\b(?i:client_?id|key_?id|user_?name|user|login|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", "identifier", True),
    "short": (ASSIGNMENT, "secret", True),
    "opaque": (r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", "secret", True),
    "address": (r"""\b(?:https?|ftp|amqp|redis|mysql|mongodb|postgres(?:ql)?|jdbc:[a-z]+)://[^\s"'<>]+""", "address", True),
}
#: What a text must hold for a pattern to match; searched first because it is much faster.
NEEDED = {"assign": ("=", ":"), "short": ("=", ":"), "account": ("=", ":"), "access": ("AKIA",), "address": ("://",)}
#: Characters that the value of an assignment has at least, to count alone and to count in company.
LONG_VALUE, SHORT_VALUE = 12, 6
#: Matches whose spans are gathered together, so that time does not grow with the square of their number.
BLOCK = 256
_SPAN = "array<struct<start: int, rank: int, end: int, kind: string>>"


def _spans(text: Column, kind: str) -> Column:
    """Leftmost matches that do not overlap, from the matches and the text between them."""
    pattern, _, _ = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("match"))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["before"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        good = piece["match"].isNotNull()
        if pattern == ASSIGNMENT:
            value = F.length(F.regexp_extract(piece["match"], f"^{pattern}$", 1))
            good &= value >= LONG_VALUE if kind == "assign" else value.between(SHORT_VALUE, LONG_VALUE - 1)
        if kind == "opaque":
            good &= piece["match"].rlike("[0-9]")
        span = F.array(F.struct(start.alias("start"), F.lit(list(KINDS).index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind")))
        return F.struct(end.alias("at"), F.when(good, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    def moved(done: Column, block: Column) -> Column:
        spans = F.transform(block["spans"], lambda s: F.struct((s["start"] + done["at"]).alias("start"), s["rank"].alias("rank"), (s["end"] + done["at"]).alias("end"), s["kind"].alias("kind")))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["blocks"], F.array(spans)).alias("blocks"))

    def gathered(pieces: Column) -> Column:
        begins = F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK))
        blocks = F.transform(begins, lambda at: F.aggregate(F.slice(pieces, at, F.lit(BLOCK)), F.struct(F.lit(0).alias("at"), none.alias("spans")), step))
        return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("blocks")), moved, lambda done: F.flatten(done["blocks"]))

    none = F.array().cast(_SPAN)
    spans = F.transform(F.array(pieces), gathered)[0]  # as a lambda's argument, the pieces are made once
    possible = reduce(Column.__or__, [F.contains(text, F.lit(x)) for x in NEEDED.get(kind, ())] or [F.lit(True)])
    return F.when(possible & text.rlike(pattern), spans).otherwise(none)


def _linked(parts: DataFrame) -> DataFrame:
    """``(row, linked)``: the weak parts of each row that have their complement in reach."""
    role = F.create_map(*[F.lit(x) for kind, (_, role, _) in KINDS.items() for x in (kind, role)])
    weak = F.col("part.kind").isin([kind for kind, (_, _, alone) in KINDS.items() if alone])
    rows = parts.where(F.exists("parts", lambda p: p["kind"].isin([k for k, (_, _, w) in KINDS.items() if w])))
    rows = rows.select("row", F.explode("parts").alias("part")).withColumn("role", role[F.col("part.kind")])
    starts, ends = F.col("part.start"), F.col("part.end")
    place = lambda side, at, of, step=0: F.struct(F.lit(side).alias("side"), (F.floor(of / REACH) + step).alias("bin"), at.alias("at"))
    places = rows.select("row", F.col("role").alias("other"), F.explode(F.array(place("after", starts, starts), place("before", ends, ends))).alias("place"))
    places = places.groupBy("row", "place.side", "place.bin", "other").agg(F.min("place.at").alias("first"), F.max("place.at").alias("last"))
    # what follows a part starts within reach of its end; what precedes it ends within reach of its start
    sought = F.array(*[place("after", ends, ends, k) for k in (0, 1)], *[place("before", starts - REACH, starts, k) for k in (-1, 0)])
    near = rows.where(weak).select("row", "part", "role", F.explode(sought).alias("place")).select("row", "part", "role", "place.*").join(places, ["row", "side", "bin"])
    near = near.where((F.col("role") != F.col("other")) & (F.col("last") >= F.col("at")) & (F.col("first") <= F.col("at") + REACH))
    company = near.groupBy("row", "part", "role").agg(F.count_if(F.col("other") == "identifier").alias("i"), F.count_if(F.col("other") == "secret").alias("s"))
    complete = F.when(F.col("role") == "identifier", F.col("s") > 0).when(F.col("role") == "secret", F.col("i") > 0).otherwise((F.col("i") > 0) & (F.col("s") > 0))
    return company.where(complete).groupBy("row").agg(F.collect_list("part").alias("linked"))


def scan(spark: SparkSession, documents: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``(document, base, spans)``, one row per row of ``documents``.

    ``document`` is a struct of the columns in ``keep`` (all by default), so their
    names clash with nothing. ``base`` holds the strong matches and ``spans`` those
    and the linked weak ones, both as ``(start, rank, end, kind)`` in order of
    start; positions are code points and ``end`` is exclusive. A null or empty text
    has no matches. Repeated rows are scanned one by one.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    found = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep or documents.columns]).alias("document"), *[_spans(text, kind).alias(kind) for kind in KINDS])
    strong = [kind for kind, (_, _, weak) in KINDS.items() if not weak]
    found = found.select(F.monotonically_increasing_id().alias("row"), "document", F.array_sort(F.concat(*strong)).alias("base"), F.concat(*KINDS).alias("parts"))
    found = stored(spark, found, "secrets")
    out = found.join(_linked(found.select("row", "parts")), "row", "left")
    return out.select("document", "base", F.array_sort(F.concat("base", F.coalesce("linked", F.array().cast(_SPAN)))).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``mark``."""

    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        more = F.when(fresh, F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), more.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
