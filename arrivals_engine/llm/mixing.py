"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix ``target / source size`` times, twice at
most. The expected copies are summed up along the source, one random offset is added, and a
document is taken once for every whole number the sum passes on its way. Documents stand in
order of size, so documents of every size are taken at the same rate and the words taken
come within about one large document of the target.

The running sum needs no single sorted task: documents are dealt into small groups by
source, size class and hash, a small table holds how many documents come before each
group, and only the place inside a group is found by sorting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivals_engine.llm.tables import read_table, saved

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0
GROUP_ROWS = 50_000
CLASSES_PER_OCTAVE = 16


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_copies: float = MOST_COPIES,
) -> DataFrame:
    """Words each source gives to the mix: source, source_size, target.

    ``sizes`` has the columns source and size. Sources in code point order, null last,
    take the weights in turn and share ``total_share`` of all words by them. A target
    stops at ``most_copies`` times the source's size; what is left is shared out again
    among the others. One row per source is all that meets in one task.
    """
    everything = Window.partitionBy()
    by_need = Window.orderBy("need", F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    in_turn = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(in_turn, place % len(weights)))
        .withColumn("most", F.col("source_size") * most_copies)
        # a source is full once the words per unit of weight reach its need
        .withColumn("need", F.col("most") / F.col("weight"))
        .withColumn(
            "level",
            (
                F.sum("source_size").over(everything) * total_share
                - F.coalesce(F.sum("most").over(before), F.lit(0.0))
            )
            / F.sum("weight").over(onward),
        )
        .withColumn("level", F.max(F.when(F.col("need") > F.col("level"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.least("most", F.col("level") * F.col("weight")).alias("target"),
        )
    )


def copies_to_take(sizes: DataFrame, targets: DataFrame, seed: int = 42) -> DataFrame:
    """How often the mix takes each document.

    ``sizes``: doc_id, source, size; further columns tell apart rows that share a doc_id.
    Adds source_size, target and copies. The same rows and seed give the same copies. A
    source without words is not taken.
    """
    keys = ["source", "size_class"]
    classed = sizes.withColumn(
        "size_class", F.floor(F.log2(F.col("size") + 1.0) * CLASSES_PER_OCTAVE).cast("int")
    )
    classes = classed.groupBy(*keys).agg(F.ceil(F.count("*") / GROUP_ROWS).alias("groups"))
    dealt = _join_by(classed, classes, keys).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", F.lit(seed)), "groups")
    )
    group = [*keys, "part"]
    earlier = (
        Window.partitionBy("source")
        .orderBy("size_class", "part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = (
        dealt.groupBy(*group)
        .agg(F.count("*").alias("rows"))
        .withColumn("rows_before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        .drop("rows")
    )
    others = [c for c in sizes.columns if c not in ("source", "size")]
    inside = Window.partitionBy(*group).orderBy("size", F.xxhash64("doc_id", F.lit(seed + 1)), *others)
    placed = _join_by(dealt.withColumn("place", F.row_number().over(inside)), starts, group)
    offset = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    place = F.col("rows_before") + F.col("place")
    return (
        _join_by(placed, targets, ["source"])
        .withColumn("copies", F.floor(offset + rate * place) - F.floor(offset + rate * (place - 1)))
        .select(*sizes.columns, "source_size", "target", "copies")
    )


def _join_by(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on keys that may be null."""
    right = right.withColumnsRenamed({k: f"right_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"right_{k}")) for k in keys]
    return left.join(right, same).drop(*[f"right_{k}" for k in keys])


def document_sizes(documents: DataFrame, *also: str) -> DataFrame:
    """doc_id, source and size: runs of characters other than ASCII white space.

    The columns ``also`` are kept.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return documents.select(
        "doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size"), *also
    )


def mix(documents: DataFrame, seed: int = 42) -> DataFrame:
    """The mixed corpus: every document as often as it is taken, columns unchanged.

    Needs doc_id, source and text; other columns are kept. Every row counts on its own, also
    where rows share a doc_id or have none.
    """
    # the documents travel under one column, so none of their names can clash
    numbered = saved(
        documents.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")),
        "mix-documents",
    )
    own_id = F.coalesce("row.doc_id", "number").alias("doc_id")
    sizes = document_sizes(numbered.select("number", own_id, "row.source", "row.text"), "number")
    sizes = saved(sizes, "mix-sizes")
    taken = copies_to_take(sizes, source_targets(sizes), seed).where("copies > 0")
    taken = taken.select("number", F.col("copies").cast("int"))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return numbered.join(taken, "number").select("row", copies).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its source's target and the words the mix takes of it."""
    sizes = saved(document_sizes(read_table(spark, tables_dir, "documents")), "mix-sizes")
    return copies_to_take(sizes, source_targets(sizes)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
    )
