"""Mix sources to target amounts of words by entropy balancing.

Each document gets the rate that stays closest (in relative entropy, weighted by words) to its prior
rate while the words taken from its source meet the source's target.  The convex dual has one multiplier
per source: a document's rate is its prior tilted by the exponential of that multiplier.  Newton steps on
the multipliers use word sums that Spark takes over all documents; the rates are then rounded into copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.components import join_facts
from marquee.session import ensure_checkpoint_dir

WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2
# Documents that one task rounds together; larger sources are split into groups of about this many.
ROUND_TOGETHER = 10_000
TOLERANCE = 1e-9
MAX_STEPS = 60

_NOT_SPACE = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_NOT_SPACE)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to a table of sources (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn and share ``share`` times all words
    in proportion to them.  No target exceeds ``max_copies`` times its source's words; what is cut off goes
    to the others by weight.  With caps filled in order of cap per weight, the common level of the others
    is the highest level seen on the way.  The window without a key handles one row per source.
    """
    order = Window.orderBy(F.isnull("source"), "source")
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    everything = Window.partitionBy()
    rest = fill.rowsBetween(0, Window.unboundedFollowing)
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return (sources.withColumn("place", F.row_number().over(order))
            .withColumn("weight", F.element_at(turn, (F.col("place") - 1) % len(weights) + 1))
            .withColumn("cap", F.col("source_size") * float(max_copies))
            .withColumn("spent", F.sum("cap").over(fill) - F.col("cap"))
            .withColumn("words", F.sum("source_size").over(everything) * share)
            .withColumn("level", F.max((F.col("words") - F.col("spent")) / F.sum("weight").over(rest)).over(everything))
            .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
            .drop("place", "weight", "cap", "spent", "words", "level"))


def _newton_step(totals: DataFrame) -> DataFrame:
    """One safeguarded Newton step on each source's multiplier, from the words taken and their derivative."""
    short = F.col("taken") < F.col("target")
    low, high = F.when(short, F.col("tilt")).otherwise(F.col("low")), F.when(short, F.col("high")).otherwise(F.col("tilt"))
    step = F.col("tilt") + F.log(F.col("target") / F.col("taken")) * F.col("taken") / F.nullif(F.col("slope"), F.lit(0.0))
    return totals.select("key", "target", "documents", low.alias("low"), high.alias("high"), step.alias("step")).select(
        "key", "target", "documents", "low", "high",
        F.when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step"))
        .otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"))


def source_tilts(sizes: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Solve the dual: one ``tilt`` per source ``key`` with sum(size * min(max_copies, prior * exp(tilt))) = target.

    ``sizes`` has ``key``, ``size`` and ``prior`` per document, ``targets`` has ``key``, ``target`` and
    ``documents``.  Sources with target 0 get a null tilt (nothing is taken).
    """
    state = targets.where("target > 0").select("key", "target", "documents", F.lit(-700.0).alias("low"),
                                               F.lit(700.0).alias("high"), F.lit(0.0).alias("tilt")).checkpoint()
    rate = F.col("prior") * F.exp("tilt")
    for _ in range(MAX_STEPS):
        # Documents of one size and prior act alike, so each task sums them before anything is shuffled.
        tilted = join_facts(sizes, state.select("key", "tilt", F.col("documents").alias("n")), "key", "n")
        taken = tilted.groupBy("key").agg(
            F.sum(F.col("size") * F.least(F.lit(float(max_copies)), rate)).alias("taken"),
            F.sum(F.when(rate < max_copies, F.col("size") * rate).otherwise(0.0)).alias("slope"))
        totals = state.join(taken, "key").checkpoint()
        miss = totals.agg(F.max(F.abs(F.col("taken") / F.col("target") - 1))).first()[0]
        if miss is None or miss < TOLERANCE:
            break
        state = _newton_step(totals).checkpoint()
    else:
        raise RuntimeError(f"source tilts did not settle in {MAX_STEPS} steps; the largest relative miss is {miss}")
    return state.select("key", "tilt")


def _round_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole copies near each rate; what rounding a longer document leaves over is made up by shorter ones."""
    rows = rows.sort_values(["words", "row_hash_1", "row_hash_2"], ascending=[False, True, True], ignore_index=True)
    left, copies = 0.0, np.ones(len(rows), dtype=np.int64)
    for i, (words, rate) in enumerate(zip(rows["words"].tolist(), rows["rate"].tolist())):
        if words:
            left += words * rate
            least = int(rate + TOLERANCE)
            copies[i] = min(max(round(left / words), least), least if rate - least < TOLERANCE else least + 1)
            left -= words * int(copies[i])
    return pd.DataFrame({"row_hash_1": rows["row_hash_1"], "row_hash_2": rows["row_hash_2"], "copies": copies})


def row_hash(*columns: str) -> list[Column]:
    """Two 64-bit hashes that together identify a row's values; hashing skips nulls, so their places are hashed too."""
    nulls = [F.isnull(c) for c in columns]
    return [F.xxhash64(*columns, *nulls).alias("row_hash_1"), F.xxhash64(F.lit(1), *nulls, *reversed(columns)).alias("row_hash_2")]


def mix_sources(documents: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source",
                prior: str | None = None, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE,
                max_copies: int = MAX_COPIES) -> DataFrame:
    """How often the mix takes each document.

    Returns, per distinct row (by id, source and text): ``id``, ``row_hash_1``, ``row_hash_2``, ``repeats``
    (its rows), ``size`` (words), ``source_size``, ``target``, ``copies`` (0 to ``max_copies``, for each of its
    rows).  ``prior`` names a column of positive prior rates (default 1; null counts as 1).  Null sources form
    a source of their own; documents without words are taken once.  Equal inputs give equal mixes.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    key = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    weight = F.coalesce(F.col(prior).cast("double"), F.lit(1.0)) if prior else F.lit(1.0)
    rows = documents.select(F.col(id_column).alias("id"), F.col(source).cast("string").alias("source"), key.alias("key"),
                            *row_hash(id_column, source, text), word_count(text).alias("size"), weight.alias("prior"))
    rows = (rows.groupBy("id", "source", "key", "row_hash_1", "row_hash_2", "size")
            .agg(F.count(F.lit(1)).alias("repeats"), F.max("prior").alias("prior"))
            .withColumn("words", F.col("size") * F.col("repeats")).checkpoint())
    sources = rows.groupBy("key", "source").agg(F.sum("words").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    targets = capped_targets(sources, weights, share, max_copies).drop("source").checkpoint()
    sizes = rows.groupBy("key", "size", "prior").agg(F.sum("words").alias("words")).select(
        "key", F.col("words").alias("size"), "prior").checkpoint()
    per_size = sizes.groupBy("key").agg(F.count(F.lit(1)).alias("documents"))
    tilts = source_tilts(sizes, targets.drop("documents").join(per_size, "key"), max_copies)
    facts = targets.join(tilts, "key", "left").withColumn("n", F.col("documents")).checkpoint()
    rate = F.least(F.lit(float(max_copies)), F.col("prior") * F.exp("tilt"))
    group = F.pmod("row_hash_1", F.ceil(F.col("documents") / ROUND_TOGETHER))
    rated = (join_facts(rows, facts, "key", "n").withColumn("rate", F.coalesce(rate, F.lit(0.0)))
             .withColumn("group", group).drop("tilt", "prior", "documents").checkpoint())
    copies = (rated.select("key", "group", "row_hash_1", "row_hash_2", "words", "rate").groupBy("key", "group")
              .applyInPandas(_round_group, "row_hash_1 long, row_hash_2 long, copies long"))
    return rated.join(copies, ["row_hash_1", "row_hash_2"]).select(
        "id", "row_hash_1", "row_hash_2", "repeats", "size", "source_size", "target", "copies")


def take_mix(documents: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source",
             **settings) -> DataFrame:
    """The mix itself: ``documents`` (all columns), each row repeated as often as ``mix_sources`` takes it."""
    taken = mix_sources(documents, id_column, text, source, **settings).where("copies > 0").select(
        F.struct("row_hash_1", "row_hash_2").alias("row_hash"), "copies")
    rows = documents.select(F.struct("*").alias("row"), F.struct(*row_hash(id_column, source, text)).alias("row_hash"))
    return (rows.join(taken, "row_hash").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .select("row.*"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its size and its source's size and target."""
    mixed = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies",
                        F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int"))).alias("_")).drop("_")
