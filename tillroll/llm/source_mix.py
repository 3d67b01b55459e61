"""Mix sources to target weights, without repeating any source more often than allowed.

Capped water-filling: all words are shared out by weight. A source whose share
exceeds its words times max_epochs is clamped there, and the excess goes to the
others by weight, until none is above. A source's documents are then
taken in whole repetitions and one fractional one, which takes documents in a
seeded order until the target is reached; the last one is cut.

The text is read once, for its number of words. All else works on that small
table, and no source, however large, is ordered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import join_small, materialise

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_STRIP = 10_000


def word_count(text: Column) -> Column:
    """Runs of characters other than blanks and line breaks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """Add `number`, from 0 in the given order, without sorting all rows in one task."""
    place = F.monotonically_increasing_id()  # the partition's number, then the row's within it
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place)
    rows = materialise(rows.withColumn("_part", F.shiftright("_place", 33)), "numbered")
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))  # a row per partition
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = join_small(rows, sizes.select("_part", before.alias("_before")), ["_part"])
    number = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.select(*df.columns, number.alias("number"))


def fill_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add `target` to sources with source_size and weight: their shares of all words."""
    capacity = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        # Each round clamps at least one more source, or ends.
        full = capacity <= F.col("weight") * F.lit(level)
        found = sources.agg(
            F.count(F.when(full, 1)).alias("clamped"),
            F.sum("source_size").alias("words"),
            F.sum(F.when(full, capacity)).alias("filled"),
            F.sum(F.when(~full, F.col("weight"))).alias("open_weight"),
        ).first()
        if found["clamped"] == clamped or not found["open_weight"]:
            break
        clamped = found["clamped"]
        level = (found["words"] - (found["filled"] or 0.0)) / found["open_weight"]
    return sources.withColumn("target", F.least(capacity, F.col("weight") * F.lit(level)))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), max_epochs: float = 3.0, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document, so that sources reach their targets.

    The sources, in order of code points and NULL last, get the weights in
    turn. The targets add up to the words of all documents, if max_epochs allows.
    Per document: doc_id, source, size in words, source_size, target (both of its source), repeats (whole
    copies), part (words of one more, cut copy) and taken (words in all). A source's taken words differ from its
    target by less than a word. Equal input and seed give equal results.

    NULL texts have no words and are taken as they are. NULL is a source of its own. Documents with
    the same doc_id are mixed as documents of their own. Other columns of docs are ignored.
    """
    order = F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]).alias("_order")
    sizes = docs.select(docs["doc_id"], docs["source"], word_count(docs["text"]).alias("size"), order)
    sizes = materialise(sizes, "document-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = numbered(sources, F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("number") % len(weights))
    sources = materialise(sources.select("source", "source_size", weight.alias("weight")), "source-weights")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    sources = fill_targets(sources, max_epochs).withColumn("repeats", epochs.cast("bigint"))
    rest = F.round(F.col("target") - F.col("repeats") * F.col("source_size")).cast("bigint")
    return take_parts(join_small(sizes, sources.withColumn("rest", rest), ["source"])).select(
        "doc_id", "source", "size", "source_size", "target", "repeats", "part",
        (F.col("repeats") * F.col("size") + F.col("part")).alias("taken"),
    )


def take_parts(docs: DataFrame) -> DataFrame:
    """Add `part`: words of each document that fill its source's `rest`, in the order of _order.

    The order is cut into strips of about 10,000 documents, so that running sums are
    taken within strips, and over the strips' totals.
    """
    strips = docs.count() // ROWS_PER_STRIP + 1
    docs = docs.withColumn("_strip", F.pmod(F.shiftright("_order", 20), F.lit(strips)))
    totals = docs.groupBy("source", "_strip").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_strip").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source", "_strip", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before"))
    docs = join_small(docs, totals, ["source", "_strip"])
    within = Window.partitionBy("source", "_strip").orderBy("_order", "doc_id", "size")
    running = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    left = F.col("rest") - F.col("_before") - running + F.col("size")
    return docs.withColumn("part", F.greatest(F.lit(0), F.least(left, F.col("size"))))


def take_texts(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as mix_sources takes it, the cut copy last.

    Needs doc_ids that are unique. Texts that are taken whole keep their white space.
    """
    words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = F.array_join(F.slice(words, 1, F.col("part").cast("int")), "")
    last = F.when(F.col("part") == F.col("size"), F.array("text")).when(F.col("part") > 0, F.array(cut))
    copies = F.concat(F.array_repeat("text", F.col("repeats").cast("int")), F.coalesce(last, F.array()))
    plan = mixed.where("taken > 0").select("doc_id", "size", "repeats", "part")
    columns = [c for c in docs.columns if c not in ("doc_id", "text")]
    joined = docs.select("doc_id", "text", F.struct(*columns or ["doc_id"]).alias("_rest")).join(plan, "doc_id")
    out = joined.select("doc_id", "_rest", F.explode(copies).alias("text"))
    return out.select("doc_id", "text", *[F.col(f"_rest.{c}").alias(c) for c in columns])
