"""Document fingerprints by SimHash, and the search for all that are close.

The terms of a text are pairs of neighbouring words, and its last word. Each term's hash votes on every bit of
the fingerprint with the term's length as weight, so long and rare terms count for more.
Texts that share most of their terms get fingerprints that differ in few bits.

Everything is DataFrame code. The votes of two bits share one sum, 32 bits apart, so 64
votes need 32 sums; they are combined before the shuffle, whatever the length of a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivals_engine.llm.bit_blocks import BITS, CROWD, dealt_by_keys
from arrivals_engine.llm.tables import read_table, saved

_HALF = 1 << 32
#: Ranges of ids for each shuffle partition, when looking for each document's successor.
RANGES_PER_PARTITION = 4


def add_fingerprints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """SimHash fingerprints of text columns: one row per row, texts left out.

    ``texts`` names the fingerprint of each text column. Null and wordless texts have the
    fingerprint 0. Other columns must be hashable; they are kept.
    """
    others = [c for c in rows.columns if c not in texts]
    keyed = rows.withColumn("row", F.monotonically_increasing_id())
    kinds = [
        F.struct(F.lit(i).alias("kind"), F.coalesce(F.col(c), F.lit("")).alias("text"))
        for i, c in enumerate(texts)
    ]
    weight = F.length("word") + F.coalesce(F.length("next"), F.lit(0))
    votes = (
        keyed.select("row", *others, F.inline(F.array(*kinds)))
        .select("row", *others, "kind", F.split(F.lower("text"), r"[\x00-\x20]+").alias("words"))
        .select(
            "row",
            *others,
            "kind",
            F.inline(
                F.arrays_zip(
                    F.col("words").alias("word"),
                    F.slice("words", F.lit(2), F.size("words")).alias("next"),
                )
            ),
        )
        .select(
            "row",
            *others,
            "kind",
            F.xxhash64("word", "next").alias("hash"),
            weight.cast("long").alias("weight"),
        )
    )
    pair = F.lit(_HALF + 1)
    sums = [
        F.sum(F.shiftrightunsigned("hash", k).bitwiseAND(pair) * F.col("weight")).alias(f"v{k}")
        for k in range(BITS // 2)
    ]
    counted = votes.groupBy("row", *others, "kind").agg(F.sum("weight").alias("all"), *sums)
    bits = F.lit(0).cast("long")
    for k in range(BITS // 2):
        low = F.col(f"v{k}").bitwiseAND(F.lit(_HALF - 1))
        high = F.shiftrightunsigned(f"v{k}", 32)
        for votes_for, bit in ((low, k), (high, k + 32)):
            value = (1 << bit) - (1 << 64 if bit == 63 else 0)
            bits = bits.bitwiseOR(F.when(votes_for * 2 > F.col("all"), F.lit(value)).otherwise(F.lit(0)).cast("long"))
    prints = counted.select("row", "kind", *others, bits.alias("print"))
    return (
        prints.groupBy("row", *others)
        .agg(*[F.max(F.when(F.col("kind") == i, F.col("print"))).alias(name) for i, name in enumerate(texts.values())])
        .drop("row")
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two texts' terms from their fingerprints, 0 to 1."""
    differing = F.bit_count(a.bitwiseXOR(b))
    return F.greatest(F.lit(0.0), F.cos(differing * F.pi() / BITS))


def fingerprints_within(
    queries: DataFrame, prints: DataFrame, max_bits: int = 3, crowd: int = CROWD
) -> DataFrame:
    """All pairs of fingerprints at most ``max_bits`` apart: query, fingerprint, bits.

    Both inputs have one column of distinct fingerprints. Each table permutes the blocks of
    bits so that others come first, and holds the fingerprints by these. Two fingerprints
    within the radius agree in the first blocks of one table at least, which shows them side
    by side. Tables of more blocks take over where more than ``crowd`` fingerprints do.
    """
    sides = queries.toDF("print").withColumn("asked", F.lit(True)).union(
        prints.toDF("print").withColumn("asked", F.lit(False))
    )
    every = sides.groupBy("print").agg(
        F.bool_or("asked").alias("asked"), F.bool_or(~F.col("asked")).alias("stored")
    )
    dealt = dealt_by_keys(every, "print", max_bits, crowd)
    bits = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    return (
        dealt.where("asked").select("key", F.col("print").alias("query"))
        .join(dealt.where("stored").select("key", F.col("print").alias("fingerprint")), "key")
        .where(bits <= max_bits)
        .select("query", "fingerprint", bits.alias("bits"))
        .distinct()
    )


def with_next_text(documents: DataFrame) -> DataFrame:
    """doc_id and text of every document, with next_id and next_text of the next doc_id.

    The last document is followed by the first. Ids are cut into ranges at quantiles, which
    are ids themselves; the first document of each range also stands at the end of the range
    before. Rows that repeat a doc_id follow each other in the order of their texts; rows
    without a doc_id come first. Null texts count as empty.
    """
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = partitions * RANGES_PER_PARTITION
    rows = documents.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(-(1 << 63))).alias("place"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    shares = [k / ranges for k in range(1, ranges)]
    least, cuts = rows.agg(
        F.min("place"), F.percentile_approx("place", shares, 100 * ranges)
    ).first()
    cuts = sorted({*(cuts or [])} - {least})
    own = F.size(F.filter(F.lit(cuts).cast("array<long>"), lambda c: c <= F.col("place")))
    before = F.when(own == 0, len(cuts)).otherwise(own - 1)
    once = F.array(F.struct(own.alias("range"), F.lit(False).alias("guest")))
    twice = F.array_append(once, F.struct(before.alias("range"), F.lit(True).alias("guest")))
    in_order = Window.partitionBy("range").orderBy("guest", "place", "text")
    return (
        rows.select("*", F.inline(F.when(F.col("place").isin([least, *cuts]), twice).otherwise(once)))
        .withColumns({"next_id": F.lead("doc_id").over(in_order), "next_text": F.lead("text").over(in_order)})
        .where("not guest")
        .select("doc_id", "text", "next_id", "next_text")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document before and after an edit, and how alike they are.

    The edit replaces the last quarter of the text by the beginning of the next document's.
    n_near counts the other fingerprints of the corpus within three bits.
    """
    n_chars = F.length("text")
    moved = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.left("text", n_chars - moved), F.left("next_text", moved))
    rows = with_next_text(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "next_id", n_chars.cast("long").alias("n_chars"), "text", edited.alias("edited")
    )
    rows = rows.withColumn("edited_sha256", F.sha2("edited", 256))
    prints = saved(add_fingerprints(rows, {"text": "print", "edited": "edited_print"}), "fingerprints")
    following = prints.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("print").alias("next_print"))
    distinct = prints.select("print").distinct()
    near = (
        fingerprints_within(distinct, distinct.withColumnRenamed("print", "other"))
        .groupBy(F.col("query").alias("print"))
        .agg((F.count("*") - 1).alias("n_near"))
    )

    def as_text(value: str) -> Column:
        return F.lower(F.lpad(F.hex(value), 16, "0"))

    return prints.join(following, "next_id", "left").join(near, "print").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text("print").alias("fingerprint"),
        as_text("edited_print").alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        F.coalesce(likeness(F.col("print"), F.col("next_print")), F.lit(0.0)).alias("near_next"),
        "n_near",
    )
