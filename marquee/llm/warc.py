"""Write web pages to WARC archives and read archives of any size back in parallel.

A task that starts in the middle of an archive cannot know whether the magic line it sees begins a record
or lies inside a page that quotes one.  So tasks emit every candidate record with the offset where its
successor must begin, and pointer jumping from the start of each file keeps the candidates on the chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.lookup import join_lookup
from marquee.plans.output import fresh_output_path, write_and_read
from marquee.session import ensure_checkpoint_dir

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
# Equal payloads of at least this many bytes are stored once and revisited.
REVISIT_FROM_BYTES = 0
# Candidates inside payloads look for their record among those that touch the same stretch of the file.
STRETCH = 1 << 16
# Links of records that one task follows at most, if more tasks than cores are needed.
LINKS_PER_TASK = 1 << 20


def sha1_base32(data: Column) -> Column:
    """SHA-1 of a binary column as 32 upper-case base32 characters."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _field(name: str, value: Column) -> Column:
    """A header line, left out for null; line breaks in the value cannot start another line."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, "[\r\n]+", "%0D%0A"), F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "1970-01-01T00:00:00Z", revisit_from_bytes: int = REVISIT_FROM_BYTES) -> None:
    """Write one record per page to archives in the new folder ``path``.

    Of pages with equal payloads of at least ``revisit_from_bytes``, that with the smallest id is a response and
    the others are revisits that refer to it; rows that repeat the smallest id are responses too, and so are
    pages whose payload no page with an id has.  A null payload counts as empty.  The pages carry no time of
    retrieval, so all records get ``date``.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_column).cast("string").alias("id"), F.col(id_column).alias("order"),
                        F.col(url).cast("string").alias("url"), payload.alias("payload")).withColumn(
        "digest", sha1_base32(F.col("payload").cast("binary"))).withColumn("size", F.octet_length("payload"))
    # Only payloads that repeat have anything to refer to; as long as they are few, no page moves.
    firsts = (rows.groupBy("digest").agg(F.min("order").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
              .select("digest", F.col("first").cast("string").alias("first")).checkpoint())
    rows = join_lookup(rows, firsts, "digest")
    revisit = F.coalesce((F.col("size") >= revisit_from_bytes) & ~F.col("first").eqNullSafe(F.col("id")) & F.isnotnull("first"),
                         F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.url_encode(c), F.lit(">"))
    header = F.concat(
        F.lit(MAGIC), _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", urn("id")), _field("WARC-Date", F.lit(date)), _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field("WARC-Refers-To", F.when(revisit, urn("first"))),
        _field("Content-Type", F.lit("application/http;msgtype=response")),
        F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit(END))
    # Two line breaks end every record, so they serve as the writer's line separator.
    (rows.withColumn("block", block).select(F.concat(header, "block"))
     .write.option("lineSep", END).option("compression", "none").text(path))


def _candidates(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Everything between two magic lines of each file: its place (``file``, offset ``at`` of its magic line) and ``body``.

    Reading splits of a file give their pieces in order, so offsets are sums of the lengths before them:
    first within a split, then over the splits of a file.
    """
    scan = (spark.read.option("lineSep", MAGIC).text(path)
            .select(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                    F.monotonically_increasing_id().alias("turn"), F.col("value").alias("body")))
    stored = fresh_output_path(spark, "warc_candidates")
    scan.write.option("compression", "zstd").parquet(stored)
    pieces = spark.read.parquet(stored)
    inside = Window.partitionBy("file", "split").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    size = F.octet_length("body") + len(MAGIC)
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (pieces.groupBy("file", "split").agg(F.sum(size).alias("size"))
              .select("file", "split", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base")))
    head = F.substring_index("body", END, 1)
    length = F.regexp_extract(head, r"(?im)^Content-Length:[ \t]*(\d{1,18})[ \t]*\r?$", 1)
    after = F.when((length != "") & (F.octet_length(head) < F.octet_length("body")),
                   F.octet_length(head) + 2 * len(END) + length.cast("long"))
    places = (pieces.select("file", "split", "turn", size.alias("size"), after.alias("after"))
              .withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(splits, ["file", "split"]).withColumn("start", F.col("base") + F.col("within")))
    # What precedes the first magic line of a file gets an offset below 0, which no chain reaches.
    placed = places.select(
        "turn", "file", (F.col("start") - len(MAGIC)).alias("at"), (F.col("start") + F.col("after")).alias("next"),
        (F.col("start") + F.col("size") - len(MAGIC)).alias("until")).checkpoint()
    return placed, pieces.select("turn", "body")


def chained(candidates: DataFrame) -> DataFrame:
    """(``file``, ``at``) of the candidates that a chain of ``next`` offsets reaches from offset 0 of their file.

    Every round doubles the length of the jumps, so the number of rounds is the logarithm of a file's records.
    Links are small beside the pages, so the rounds run in fewer tasks than a shuffle of pages would.
    """
    spark = candidates.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, candidates.count() // LINKS_PER_TASK)
    # Every round is kept as Parquet, where sorted offsets take a fraction of a checkpoint's room.
    keep = lambda df: write_and_read(df.coalesce(tasks).sortWithinPartitions("file", "at"), fresh_output_path(spark, "warc_links"))
    starts = candidates.select("file", F.col("at").alias("next"))
    jumps = keep(candidates.select("file", "at", "next").join(starts, ["file", "next"]).select("file", "at", "next"))
    reached = keep(candidates.where("at = 0").select("file", "at"))
    while not jumps.isEmpty():
        further = reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = keep(reached.union(further))
        onward = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("last"))
        jumps = keep(jumps.join(onward, ["file", "next"]).select("file", "at", F.col("last").alias("next")))
    return reached


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of uncompressed WARC files, each file split among tasks: ``record_id``, ``record_type``, ``target_uri``,
    ``refers_to``, ``payload_digest`` (as the header states it), ``block_length`` and ``block`` (binary, with its HTTP
    header if it has one).  A record that the end of its file cuts short is left out, and so is what follows a broken
    header."""
    placed, bodies = _candidates(spark, path)
    on_chain = placed.join(chained(placed), ["file", "at"]).checkpoint()
    # Nearly all candidates are whole records: those that are not are looked up, and the bodies stay where they are.
    others = placed.join(on_chain.where("until = next").select("turn"), "turn", "left_anti").select("turn")
    simple = join_lookup(bodies, others.checkpoint(), "turn", "left_anti").select("body")
    # Records whose payload holds a magic line are put together from several candidates.
    broken = on_chain.where("until != next and next is not null")
    stretches = F.sequence(F.floor(F.col("at") / STRETCH), F.floor(F.col("next") / STRETCH))
    inner = placed.join(on_chain.select("turn"), "turn", "left_anti").withColumn("stretch", F.floor(F.col("at") / STRETCH))
    parts = (broken.select("file", F.col("at").alias("record"), "next", F.explode(stretches).alias("stretch"))
             .join(inner.drop("next"), ["file", "stretch"]).where("at > record and at < next").select("file", "record", "at", "turn")
             .union(broken.select("file", F.col("at").alias("record"), "at", "turn")))
    joined = (join_lookup(bodies, parts.checkpoint(), "turn", "inner").groupBy("file", "record")
              .agg(F.array_sort(F.collect_list(F.struct("at", "body"))).alias("parts"))
              .select(F.array_join("parts.body", MAGIC).alias("body")))
    head = F.substring_index("body", END, 1)
    value = lambda name: F.nullif(F.regexp_extract(F.col("head"), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))
    length = value("Content-Length").cast("long")
    return (simple.union(joined).withColumn("head", head)
            .select(value("WARC-Record-ID").alias("record_id"), value("WARC-Type").alias("record_type"),
                    value("WARC-Target-URI").alias("target_uri"), value("WARC-Refers-To").alias("refers_to"),
                    value("WARC-Payload-Digest").alias("payload_digest"), length.alias("block_length"),
                    F.substring(F.col("body").cast("binary"), F.octet_length("head") + len(END) + 1, length.cast("int")).alias("block"))
            .where(F.octet_length("block") == F.col("block_length")))


def page_records(records: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Pages of archives that ``write_archives`` wrote: id, size and digest of the full payload, and what a revisit refers to.

    ``payload`` is null for revisits, whose size and digest their headers state.
    """
    http = F.substring_index(F.col("block").cast("string"), END, 1)
    page = lambda c: F.url_decode(F.regexp_extract(c, r"<urn:page:(.*)>", 1)).cast(id_type)
    stated = F.regexp_extract(http, r"(?im)^Content-Length:[ \t]*(\d+)", 1).cast("long")
    response = F.col("record_type") == "response"
    payload = F.when(response, F.substring(F.col("block"), F.octet_length(http) + len(END) + 1, F.octet_length("block")))
    return (records.select(page("record_id").alias("page_id"), stated.alias("stated"), payload.alias("payload"), "payload_digest",
                           "record_type", page("refers_to").alias("refers_to"), F.col("target_uri").alias("url"))
            .select("page_id", F.coalesce(F.octet_length("payload"), "stated").cast("long").alias("payload_bytes"),
                    F.coalesce(sha1_base32(F.col("payload")), F.substring("payload_digest", 6, 32)).alias("payload_digest"),
                    "record_type", "refers_to", "url", "payload"))


def run_page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and describe each page's record."""
    path = fresh_output_path(spark, "warc")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return page_records(read_archives(spark, path)).drop("payload", "url")
