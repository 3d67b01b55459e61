"""Find secrets in texts and tell live ones from widely copied examples.

Three patterns find base spans in each text: values assigned to names such as
`password`, cloud access keys, and long hexadecimal strings. What a single text
cannot show is whether a value is a documentation example. So every value is
counted over the whole corpus by distinct repository and owner: a value that
stands in the texts of many owners is an example, one that a single owner has
looks live. Bare copies of a live assigned value, without a telling name beside
them, are then reported as spans of the kind `reuse`.

Everything runs as DataFrame expressions, without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialise

NAME = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
VALUE = r"[A-Za-z0-9+/_.=-]"
OPAQUE = r"[A-Za-z0-9+/_.=-]"
# Kind, pattern (group 1: the secret value) and least length of the value, in reporting order.
KINDS = {
    "assign": (f"{NAME}({VALUE}+)", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?<![0-9a-f])([0-9a-f]{24,})", 24),
}
# Any long unbroken string; it counts only if its value is a live secret elsewhere.
BARE = rf"(?<!{OPAQUE})({OPAQUE}{{16,}})"
# A value that at least so many owners have is an example.
EXAMPLE_OWNERS = 3


def spans(text: Column, kind: str, pattern: str, least: int) -> Column:
    """Leftmost non-overlapping matches as (start, order, kind, end, value), in code points.

    The stretches between the matches come from a split by the same pattern,
    so the running sum of lengths gives each match's place.
    """
    order = [*KINDS, "reuse"].index(kind)
    steps = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("value"),
    )
    nothing = F.expr(
        "named_struct('at', 0, 'found', cast(array() as "
        "array<struct<start:int,order:int,kind:string,end:int,value:string>>))"
    )

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.char_length(x["gap"])
        end = start + F.coalesce(F.char_length(x["match"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
            end.alias("end"), x["value"].alias("value"),
        )
        good = F.char_length(x["value"]) >= least
        found = F.when(good, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    found = F.aggregate(steps, nothing, step, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(nothing["found"])


def _listed(found: Column) -> Column:
    parts = F.transform(
        F.array_sort(found), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")


def candidate_spans(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """Base spans and bare long strings of every document, written to a table."""
    text = F.coalesce(F.col("text"), F.lit(""))
    base = [spans(text, kind, *rule) for kind, rule in KINDS.items()]
    found = docs.select(
        "doc_id",
        F.xxhash64(text).alias("text_hash"),
        repository.cast("string").alias("repository"),
        owner.cast("string").alias("owner"),
        F.concat(*base).alias("base"),
        F.filter(spans(text, "reuse", BARE, 16), lambda s: s["value"].rlike("[0-9]")).alias("bare"),
    )
    return materialise(found, "secret-spans")


def value_ownership(candidates: DataFrame) -> DataFrame:
    """Distinct repositories and owners of every candidate value, by the value's hash.

    Each step sums within its input partition first, so that a value that
    stands in a third of all documents reaches the shuffle as few rows.
    """
    values = F.transform(F.concat("base", "bare"), lambda s: F.sha2(s["value"], 256))
    return (
        candidates.select("repository", "owner", F.explode(F.array_distinct(values)).alias("value_hash"))
        .groupBy("value_hash", "owner", "repository")
        .agg(F.lit(1).alias("one"))
        .groupBy("value_hash", "owner")
        .agg(F.count("one").alias("repositories"))
        .groupBy("value_hash")
        .agg(F.sum("repositories").alias("repositories"), F.count(F.lit(1)).alias("owners"))
    )


def judged_spans(candidates: DataFrame, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """One row per (doc_id, text_hash) with spans: live and example counts, reused live values."""
    owned = value_ownership(candidates)
    one = candidates.select("doc_id", "text_hash", F.explode(F.concat("base", "bare")).alias("span"), "base")
    one = one.withColumn("value_hash", F.sha2("span.value", 256))
    secret = one.where("span.kind != 'reuse'").select("value_hash").distinct()
    apart = ~F.exists("base", lambda b: (b["start"] < F.col("span.end")) & (b["end"] > F.col("span.start")))
    bare = F.col("span.kind") == "reuse"
    live = F.col("owners") < example_owners
    return (
        one.where(~bare | apart)
        .join(secret, "value_hash")
        .join(owned, "value_hash")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.count_if(live).alias("n_live"),
            F.count_if(~live & ~bare).alias("n_example"),
            F.collect_set(F.when(bare & live, F.col("span"))).alias("reused"),
        )
    )


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """Secret spans of every document, as kind:start:end lists, with live and example counts.

    `repository` and `owner` name the columns that say where a text was found.
    Offsets count code points, the end exclusive. A NULL or empty text has no
    spans; a NULL owner counts as one owner. Repeated rows give repeated results.
    """
    candidates = candidate_spans(docs, F.col(repository), F.col(owner))
    judged = judged_spans(candidates)
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    reused = F.coalesce("reused", F.slice("base", 1, 0))
    return candidates.join(judged, ["doc_id", "text_hash"], "left").select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat("base", reused)).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
        F.coalesce("n_example", F.lit(0)).alias("n_example"),
    )


def redact_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """The documents with every secret value replaced by [SECRET]; names beside it stay.

    Base patterns are replaced wherever they match; live values also where
    they stand bare. All rows and columns are kept, n_chars follows the text.
    """
    judged = judged_spans(candidate_spans(docs, F.col(repository), F.col(owner)))
    values = judged.where(F.size("reused") > 0).select(
        "doc_id", "text_hash", F.transform("reused", lambda s: s["value"]).alias("live_values")
    )
    values = materialise(values, "reused-secrets")
    text = F.regexp_replace("text", f"({NAME}){VALUE}{{6,}}", "$1[SECRET]")
    text = F.regexp_replace(text, r"AKIA[A-Z0-9]{16,}|(?<![0-9a-f])[0-9a-f]{24,}", "[SECRET]")
    bare = F.aggregate("live_values", text, lambda t, value: F.replace(t, value, F.lit("[SECRET]")))
    clean = F.when(F.col("live_values").isNull(), text).otherwise(bare)
    hashed = docs.withColumn("text_hash", F.xxhash64(F.coalesce(F.col("text"), F.lit(""))))
    changed = hashed.join(values, ["doc_id", "text_hash"], "left").withColumn("text", clean)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast("long"))
    return changed.select(*docs.columns)
