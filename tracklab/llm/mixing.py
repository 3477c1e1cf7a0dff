"""Mix the documents of several sources to target weights by Pareto order sampling.

Each source gets a share of the words of the mix by its weight, at most
`max_repeat` times its own words; what a full source cannot take goes to the
others by their weights. A source whose target is q times its size takes
floor(q) whole copies of every document for certain. The fractional rest is a
sample of fixed size in words: a document's chance of inclusion is in proportion
to its words, at most 1, so that the expected words add up to the rest. Each
document draws u and is ranked by its odds u / (1 - u) divided by the odds of
inclusion, and the lowest ranks are taken until the next document would pass the
target. Further passes fill what is left with the next documents that still fit.

The draw is a hash of the document, so reruns agree. Sources are never
gathered: their ranks are summed in slices first, and only the slice holding
the end of the sample is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklab.llm.batches import materialise, small_side, unused

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Equal slices of the rank range in which a source's words are summed.
SLICES = 1 << 16
#: Passes that fill the sample; each later one only has the room its predecessors left.
PASSES = 4


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_repeat: float) -> DataFrame:
    """Add target (words of the mix) to a table of (source, source_size).

    Sources take the weights in turn by code point, NULL last. The targets add
    up to share times all words, unless every source is full before.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    by_fill = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sources.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeat)))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("rest", F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("level", F.col("rest") / F.sum("weight").over(after))
        .withColumn("place", F.row_number().over(by_fill))
        .withColumn("open", F.when(F.col("level") < F.col("fills_at"), F.struct("place", "level")))
        .withColumn("level", F.min("open").over(everything)["level"])
        .select(*sources.columns, F.least("most", F.coalesce(F.col("weight") * F.col("level"), F.col("most"))).alias("target"))
    )


def chance_per_word(sized: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per source_key, the factor per_word at which chances of least(1, per_word * size) give room words on average."""
    words, squares = F.col("n") * F.col("size"), F.col("n") * F.col("size").cast("double") * F.col("size")
    by_size = Window.partitionBy("source_key").orderBy(F.col("size").desc())
    larger = F.coalesce(F.sum(words).over(by_size.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum(squares).over(by_size.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # Documents larger than the first size whose chance is no more than 1 are certain.
    return (
        sized.filter("size > 0").groupBy("source_key", "size").agg(F.count("*").alias("n"))
        .select("source_key", "size", larger.alias("larger"), others.alias("others"))
        .join(small_side(rooms.select("source_key", "room")), "source_key")
        .withColumn("per_word", (F.col("room") - F.col("larger")) / F.col("others"))
        .filter(F.col("per_word") * F.col("size") <= 1)
        .groupBy("source_key").agg(F.max_by("per_word", "size").alias("per_word"))
    )


def _rank() -> Column:
    """Pareto rank: odds of the draw over odds of inclusion, put on a scale from 0 to 1."""
    chance = F.least(F.greatest(F.col("per_word") * F.col("size"), F.lit(1e-12)), F.lit(1 - 1e-12))
    odds = (F.col("draw") / (1 - F.col("draw"))) / (chance / (1 - chance))
    return odds / (1 + odds)


def _fill(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    """One pass: per source, how far up the ranks it can take documents no larger than the room left."""
    key = ["source_key"]
    open_ = (
        ranked.join(small_side(plan.select("source_key", "room", "reached")), key)
        .filter((F.col("rank") > F.col("reached")) & (F.col("size") <= F.col("room")) & (F.col("size") > 0))
        .withColumn("slice", F.floor(F.col("rank") * SLICES))
    )
    running = Window.partitionBy("source_key").orderBy("slice")
    slices = (
        open_.groupBy("source_key", "slice", "room").agg(F.sum("size").alias("words"))
        .withColumn("upto", F.sum("words").over(running))
    )
    cut = slices.groupBy("source_key").agg(
        F.min(F.when(F.col("upto") > F.col("room"), F.struct("slice", (F.col("upto") - F.col("words")).alias("before")))).alias("cut"),
        F.sum("words").alias("all_words"),
    )
    cut = materialise(cut)
    ends = cut.filter("cut is not null").select("source_key", "cut.slice", "cut.before")
    inside = (
        open_.join(small_side(ends), ["source_key", "slice"])
        .groupBy("source_key", "slice", "room", "before", "rank").agg(F.sum("size").alias("size"))
        .withColumn("upto", F.col("before") + F.sum("size").over(Window.partitionBy("source_key").orderBy("rank")))
    )
    fits = F.col("upto") <= F.col("room")
    last = inside.groupBy("source_key").agg(
        F.max(F.when(fits, F.col("rank"))).alias("end"), F.max(F.when(fits, F.col("upto"))).alias("took")
    )
    found = cut.join(last, key, "left").select(
        "source_key",
        F.when(F.col("cut").isNull(), 1.0).otherwise(F.coalesce("end", F.col("cut.slice") / SLICES)).alias("end"),
        F.when(F.col("cut").isNull(), F.col("all_words")).otherwise(F.coalesce("took", F.col("cut.before"))).alias("took"),
    )
    step = F.struct(F.coalesce("end", "reached").alias("upto"), F.col("room").alias("largest"))
    return materialise(
        plan.join(found, key, "left").select(
            "source_key", "source_size", "target", "copies", "per_word",
            F.concat("passes", F.array(step)).alias("passes"),
            F.greatest("reached", F.coalesce("end", "reached")).alias("reached"),
            (F.col("room") - F.coalesce("took", F.lit(0))).alias("room"),
        )
    )


#: Columns that the mix adds.
ADDED = ("size", "source_size", "target", "copies")


def _sized(documents: DataFrame, seed: int) -> DataFrame:
    """Add size, draw (0 to 1, by a hash of the document) and a source key that is never NULL."""
    bits = F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(F.lit((1 << 52) - 1))
    key = F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), "source"))
    return documents.withColumns({"size": count_words(F.col("text")), "draw": (bits + 0.5) / float(1 << 52), "source_key": key})


def mix(
    documents: DataFrame,
    weights: Sequence[float] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    max_repeat: float = 2.0,
    seed: int = 7,
    keep_text: bool = True,
) -> DataFrame:
    """Add size, source_size, target and copies (how often the mix takes it) to documents.

    documents needs doc_id, text and source; other columns pass through, and
    those named as an added column are replaced. With keep_text false only
    doc_id, source and the added columns return, which reads the texts once.
    A NULL text has size 0; a document without words gets the certain copies
    only. A NULL source is a source of its own. Rows equal in doc_id, text and
    source share one draw and are taken together. An empty table gives none.
    """
    # Other columns travel in one, so none can clash with those used here.
    others = [c for c in documents.columns if c not in ("doc_id", "text", "source", *ADDED)]
    own = documents.select("doc_id", "text", "source", *([F.struct(*(F.col(f"`{c}`") for c in others)).alias("others")] if others else []))
    sized = materialise(_sized(own, seed).select("doc_id", "source", "source_key", "size", "draw"))
    sources = sized.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, max_repeat)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0).cast("long")
    plan = materialise(
        targets.select("source_key", "source_size", "target", copies.alias("copies")).select(
            "*",
            F.expr("cast(array() as array<struct<upto:double,largest:double>>)").alias("passes"),
            F.lit(-1.0).alias("reached"),
            F.greatest(F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0.0)).alias("room"),
        )
    )
    chances = chance_per_word(sized, plan)
    plan = materialise(plan.join(chances, "source_key", "left").withColumn("per_word", F.coalesce("per_word", F.lit(1.0))))
    ranked = materialise(sized.join(small_side(plan.select("source_key", "per_word")), "source_key").select("source_key", "size", _rank().alias("rank")))
    for _ in range(PASSES):
        plan = _fill(ranked, plan)
    rows = _sized(own, seed) if keep_text else sized
    taken = F.exists("passes", lambda p: (F.col("rank") <= p["upto"]) & (F.col("size") <= p["largest"])) & (F.col("size") > 0)
    mixed = (
        rows.join(small_side(plan.select("source_key", "source_size", "target", "copies", "per_word", "passes")), "source_key")
        .withColumn("rank", _rank())
        .withColumn("copies", F.col("copies") + F.when(taken, 1).otherwise(0))
    )
    return mixed.select("doc_id", *(["text"] if keep_text else []), "source", *(["others.*"] if keep_text and others else []), *ADDED)


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """One row per taken copy."""
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias(unused(mixed, "copy"))
    return mixed.filter("copies > 0").select("*", copy).select([F.col(f"`{c}`") for c in mixed.columns])
