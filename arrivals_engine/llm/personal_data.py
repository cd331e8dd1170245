"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Everything is a column expression, so the search runs inside Spark's own tasks. The
patterns find the leftmost longest spans as a plain scan would, but never start inside a run
of characters that an earlier start has already tried. That keeps the time in proportion to
the text, whatever it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivals_engine.llm.tables import read_table

#: Kinds that are reported wherever their pattern and check agree, in order of report.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that need a checksum or a word nearby to be reported.
SCORED_KINDS = ("iban", "local_phone", "national_id")

PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9+.)-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: What a text must hold for the pattern to be worth trying.
NEEDS = {"email": "@", "phone": "+", "ip": ".", "national_id": "-"}
#: Words that make a span of the kind likelier when they stand close by.
CONTEXT = {
    "email": r"e-?mail|contact|write to",
    "ip": r"\bip\b|address|host|server",
    "card": r"card|visa|credit|debit|payment",
    "phone": r"phone|\btel\b|call|mobile|fax",
    "iban": r"iban|account|bank|transfer",
    "local_phone": r"phone|\btel\b|call|mobile|fax",
    "national_id": r"\bssn\b|social security|national id",
}
CONTEXT_CHARS = 40
#: Score of a span whose pattern matched, whose checksum held, and with a word nearby.
PATTERN_SCORE, CHECKSUM_SCORE, CONTEXT_SCORE = 0.4, 0.4, 0.2
LEAST_SCORE = 0.6
#: Spans whose places are summed up at a time; bounds the copying in long lists.
SLICE = 1000


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return found.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return _mod_97(F.replace(found, F.lit(" "), F.lit(""))) == 1
    return F.lit(True)


def _mod_97(account: Column) -> Column:
    """The remainder that is 1 for valid account numbers: letters count from 10, and the
    first four characters go last."""
    turned = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    values = F.transform(
        F.split(turned, ""), lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    )
    return F.aggregate(
        values, F.lit(0), lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97
    )


def _places(gaps: Column, found: Column) -> Column:
    """Start of every match, from the texts between the matches and the matches."""
    steps = F.arrays_zip(
        F.transform(gaps, F.length).alias("gap"), F.transform(found, F.length).alias("match")
    )
    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts"))

    def one_slice(done: Column, k: Column) -> Column:
        at = F.coalesce(F.get(done, F.size(done) - 1)["end"], F.lit(0))
        return F.array_append(
            done,
            F.aggregate(
                F.slice(steps, k * SLICE + 1, F.lit(SLICE)),
                F.struct(at.alias("end"), F.array().cast("array<int>").alias("starts")),
                lambda a, s: F.struct(
                    (a["end"] + s["gap"] + F.coalesce(s["match"], F.lit(0))).alias("end"),
                    F.array_append(a["starts"], a["end"] + s["gap"]).alias("starts"),
                ),
            ),
        )

    slices = F.sequence(F.lit(0), F.floor((F.size(gaps) - 1) / SLICE).cast("int"))
    done = F.aggregate(slices, F.slice(F.array(nothing), 1, 0), one_slice)
    return F.flatten(F.transform(done, lambda s: s["starts"]))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data: doc_id and spans, one row per document.

    A span has start, order (of its kind in BASE_KINDS, then SCORED_KINDS), end
    (start and end count characters, end exclusive), kind and score. Spans are sorted by start, then kind.
    Within a kind they do not overlap. A match that fails its check is dropped and its text
    not tried again. Spans of the base kinds are always kept; the others from a score of
    0.6. Null and empty texts have no spans.
    """
    kinds = (*BASE_KINDS, *SCORED_KINDS)
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<string>")
    found = {}
    for kind in kinds:
        matches = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
        found[kind] = F.when(text.contains(NEEDS[kind]), matches).otherwise(none) if kind in NEEDS else matches
    rows = documents.select("doc_id", text.alias("text"), *[c.alias(k) for k, c in found.items()])

    def spans(order: int, kind: str) -> Column:
        starts = _places(F.split("text", PATTERNS[kind], -1), F.col(kind))

        def span(match: Column, start: Column) -> Column:
            near = F.substring(
                F.col("text"),
                F.greatest(start + 1 - CONTEXT_CHARS, F.lit(1)),
                F.length(match) + 2 * CONTEXT_CHARS,
            )
            valid = _valid(kind, match)
            checked = CHECKSUM_SCORE if kind in ("card", "ip", "iban") else 0.0
            context = F.when(F.lower(near).rlike(CONTEXT[kind]), CONTEXT_SCORE).otherwise(0.0)
            score = F.when(valid, F.lit(PATTERN_SCORE + checked) + context)
            return F.struct(
                start.alias("start"),
                F.lit(order).alias("order"),
                (start + F.length(match)).alias("end"),
                F.lit(kind).alias("kind"),
                F.round(score, 2).alias("score"),
            )

        # the last gap has no match after it
        own = F.zip_with(F.col(kind), F.slice(starts, F.lit(1), F.size(kind)), span)
        least = 0.0 if kind in BASE_KINDS else LEAST_SCORE
        empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,score:double>>")
        return F.when(F.size(kind) > 0, F.filter(own, lambda s: s["score"] >= least)).otherwise(empty)

    every = F.concat(*[spans(i, k) for i, k in enumerate(kinds)])
    return rows.select("doc_id", F.array_sort(every).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many spans of each kind every document holds, and where they are."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
