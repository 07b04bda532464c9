"""Career history of actors and per-title cast features from the credits table.

Career order for an actor is ascending year (unknown year first) then ascending
``credit_seq``; within a title the lead holds the highest ``credit_seq``.
Running values use the skew-safe segmented scan of ``marquee.operators.running``;
per-title and per-actor summaries are map-side combined aggregates or top-k
windows that Spark limits before the shuffle.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.parsing import blockbuster_hit, blockbuster_ratio
from marquee.operators.running import Lag, running_by_key

ACTOR = "acteur_name"
SEQ = "credit_seq"
# Stand-in for an unknown year when ranking credits latest-first: below every real year.
_NO_YEAR = -(2 ** 31)


def career_order(year: str = "year", seq: str = SEQ) -> list[Column]:
    return [F.col(year).asc_nulls_first(), F.col(seq).asc()]


def with_hits(credits: DataFrame) -> DataFrame:
    """Add ``ratio`` = income / budget and the 0/1 blockbuster flag ``hit``."""
    return credits.withColumns({"ratio": blockbuster_ratio("budget", "income"),
                                "hit": blockbuster_hit("budget", "income")})


def actor_careers(credits: DataFrame, films: bool = True, hits: bool = True, income: bool = True) -> DataFrame:
    """Per credit: ``films_so_far``, ``hits_so_far``, ``prior_hits``, ``known``, ``prev_income``.

    ``films``, ``hits`` and ``income`` choose the statistics to compute.  All columns of ``credits`` travel
    through the scan, so pass only those that are needed afterwards.

    films_so_far counts the actor's credits up to and including this one;
    hits_so_far sums the blockbuster flag the same way and prior_hits excludes
    this credit; prev_income is the gross of the actor's preceding credit (0 at
    debut, null when that gross is unknown).
    The credits are read several times rather than stored, so pass a table and not the result of long work.  The
    careers aren't stored either: persist them if several results need them.
    """
    scanned = running_by_key(
        with_hits(credits) if hits else credits, [ACTOR], career_order(),
        count="films_so_far" if films else None,
        sums={"hits_so_far": F.col("hit").cast("bigint")} if hits else None,
        lags={"prev_income": Lag(F.col("income"), 0.0)} if income else None,
        keep_input=False)
    if hits:
        scanned = scanned.withColumns({
            "hits_so_far": F.col("hits_so_far").cast("bigint"),
            "prior_hits": (F.col("hits_so_far") - F.col("hit")).cast("bigint"),
            "known": (F.col("hits_so_far") >= 1).cast("int")})
    return scanned.withColumn("prev_income", F.col("prev_income").cast("double")) if income else scanned


def title_running_hits(credits: DataFrame) -> DataFrame:
    """Per credit, running total of the supplied star power within its title."""
    scanned = running_by_key(credits.select("title", "year", SEQ, "shifted"), ["title"], career_order(),
                             sums={"title_total": F.col("shifted")})
    return scanned.withColumn("title_total", F.when(F.col("shifted").isNotNull(),
                                                    F.col("title_total")).cast("double"))


def cast_star_power(credits: DataFrame) -> DataFrame:
    """Per exact title: the highest supplied star power among its credits."""
    return credits.groupBy("title").agg(F.max("shifted").alias("star_power"))


def cast_previous_income(careers: DataFrame) -> DataFrame:
    """Per exact title: mean of the non-null previous-film gross of its credits."""
    return careers.groupBy("title").agg(F.avg("prev_income").alias("prev_income_mean"))


def cast_experience(careers: DataFrame, slots: int = 3) -> DataFrame:
    """Per exact title: ``films_so_far`` of its last ``slots`` credits (slot 1 = highest credit_seq).

    The ``row_number() <= slots`` filter lets Spark keep at most ``slots`` rows per
    title in each task before the shuffle, so a title with many credits is cheap.
    """
    w = Window.partitionBy("title").orderBy(F.col(SEQ).desc())
    top = careers.withColumn("_slot", F.row_number().over(w)).where(F.col("_slot") <= slots)
    return top.groupBy("title").agg(*[
        F.max(F.when(F.col("_slot") == i, F.col("films_so_far"))).cast("bigint").alias(f"actor{i}_films")
        for i in range(1, slots + 1)])


def cast_careers(credits: DataFrame) -> DataFrame:
    """Careers with what the cast features of a title need."""
    return actor_careers(credits.select(ACTOR, "title", "year", SEQ, "income", "shifted"), hits=False)


def title_cast_features(credits: DataFrame, careers: DataFrame | None = None) -> DataFrame:
    """Per exact title: star_power, actor1..3_films and prev_income_mean in one table."""
    if careers is None:
        # Two summaries read them.
        careers = cast_careers(credits).persist(StorageLevel.MEMORY_AND_DISK)
    per_title = careers.groupBy("title").agg(
        F.max("shifted").alias("star_power"),
        F.avg("prev_income").alias("prev_income_mean"))
    return per_title.join(cast_experience(careers), "title")


def latest_value(credits: DataFrame) -> DataFrame:
    """Per actor: title and gross of the latest credit (greatest year, then credit_seq)."""
    rank = F.struct(F.coalesce(F.col("year"), F.lit(_NO_YEAR)).alias("y"), F.col(SEQ).alias("s"))
    latest = credits.groupBy(ACTOR).agg(F.max_by(F.struct("title", "income"), rank).alias("_l"))
    return latest.select(ACTOR, F.col("_l.title").alias("latest_title"),
                         F.col("_l.income").alias("latest_income"))


def recent_credits(credits: DataFrame, n: int = 5) -> DataFrame:
    """Each actor's ``n`` latest credits (descending year with unknown last, then credit_seq)."""
    w = Window.partitionBy(ACTOR).orderBy(F.col("year").desc_nulls_last(), F.col(SEQ).desc())
    return credits.withColumn("_recent", F.row_number().over(w)).where(F.col("_recent") <= n).drop("_recent")


def recent_mean(credits: DataFrame, careers: DataFrame | None = None, n: int = 5) -> DataFrame:
    """Per actor: truncated mean lead experience (actor1_films) of the titles of their n latest credits."""
    if careers is None:
        careers = actor_careers(credits.select(ACTOR, "title", "year", SEQ), hits=False, income=False)
    lead = cast_experience(careers, slots=1)
    recent = recent_credits(credits.select(ACTOR, "title", "year", SEQ), n)
    joined = recent.join(lead, "title", "left")
    return joined.groupBy(ACTOR).agg(F.avg("actor1_films").cast("bigint").alias("recent_mean"))


def entity_peak_any_slot(credits: DataFrame, careers: DataFrame | None = None) -> DataFrame:
    """Per actor: the highest cast-experience slot value over every title they are credited in."""
    if careers is None:
        careers = actor_careers(credits.select(ACTOR, "title", "year", SEQ), hits=False, income=False)
    slots = cast_experience(careers).select(
        "title", F.greatest("actor1_films", "actor2_films", "actor3_films").alias("_best"))
    titles = credits.select(ACTOR, "title").distinct()
    return (titles.join(slots, "title", "left").groupBy(ACTOR)
            .agg(F.max("_best").cast("bigint").alias("peak_experience")))
