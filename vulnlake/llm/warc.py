"""Web archives (WARC 1.1): writing pages, and reading records back in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vulnlake.llm.storage import stored

MAGIC = "WARC/1.1\r\n"
BLANK = "\r\n\r\n"
# Equal payloads of at least this size are stored once.
REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"


def write_pages(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) below ``path``.

    Of rows with equal HTML of at least ``REVISIT_BYTES`` bytes, those with the
    smallest id hold the payload; the others are revisits that hold only its HTTP
    header.  Null HTML counts as empty, a null url leaves the target out.  Rows that
    repeat an id give records that repeat a record id.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    # Written first, so that its size is known: small, it is broadcast, and no HTML is shuffled.
    first = stored(rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
                   .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    rows = rows.join(first, "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html"), F.lit(BLANK))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))

    def urn(column: str) -> Column:
        return F.concat(F.lit(f"<{PAGE_URN}"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    record = F.concat(
        F.lit(f"{MAGIC}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn("page_id"),
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", "%20")), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "), urn("first_id"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit(BLANK), block)
    rows.select(record.alias("value")).write.option("lineSep", BLANK).text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives below ``path``: ``head`` with the header lines, ``block`` as bytes.

    The files are cut at the magic line of a record, by as many tasks as Spark splits
    them into.  A payload may hold that line too, so each place is only a candidate,
    whose header says where its successor starts.  Only candidates that the chain from
    the start of their file reaches are records; the text of the others goes back into
    the record around them.
    """
    segments = stored(spark.read.option("lineSep", MAGIC).text(path).select(
        F.monotonically_increasing_id().alias("id"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("at"), "value"), "segments", compression="zstd")
    candidates = stored(_candidates(segments), "candidates")
    inner = stored(_inside_payloads(candidates), "inner")
    if inner.isEmpty():
        return _parsed(segments.join(candidates.where("start < 0"), "id", "left_anti").select("value"))
    parts = inner.select("id", "record").unionByName(inner.select(F.col("record").alias("id"), "record").distinct())
    whole = segments.join(parts.select("id").unionByName(candidates.where("start < 0").select("id")), "id", "left_anti")
    joined = segments.join(parts, "id").groupBy("record").agg(
        F.sort_array(F.collect_list(F.struct("id", "value"))).alias("parts")).select(
        F.array_join(F.col("parts.value"), MAGIC).alias("value"))
    return _parsed(whole.select("value").unionByName(joined))


def _head(value: str = "value") -> Column:
    return F.substring_index(value, BLANK, 1)


def header(name: str, head: Column | str = "head") -> Column:
    """Value of a header line, null if there is none."""
    return F.nullif(F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _candidates(segments: DataFrame) -> DataFrame:
    """Place of each candidate in its file, that of its successor, and its run.

    Candidates of one split that follow each other directly form a run, so that the
    chain has a link per run, not per record.  What comes before the first magic line
    of a file has a negative place.
    """
    magic = len(MAGIC)
    sized = segments.select(
        "id", "file", "at", (F.octet_length("value") + magic).alias("size"),
        (F.octet_length(_head()) + magic + 2 * len(BLANK) + header("Content-Length", _head()).try_cast("long")).alias("reach"))
    before = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    splits = sized.groupBy("file", "at").agg(F.sum("size").alias("total")).select(
        "file", "at", (F.coalesce(F.sum("total").over(before), F.lit(0)) - magic).alias("base"))
    order = Window.partitionBy("file", "at").orderBy("id")
    placed = (sized.join(splits, ["file", "at"])
              .withColumn("start", F.col("base") + F.sum("size").over(order) - F.col("size"))
              .withColumn("next", F.col("start") + F.col("reach")))
    breaks = (~F.lag("next").over(order).eqNullSafe(F.col("start"))).cast("int")
    return placed.withColumn("break", breaks).select(
        "id", "file", "start", "next", F.struct("at", F.sum("break").over(order).alias("n")).alias("run"))


def _inside_payloads(candidates: DataFrame) -> DataFrame:
    """Candidates that no chain reaches, with the ``record`` (an id) whose payload holds them."""
    found = candidates.where("start >= 0")
    last = found.groupBy("file", "run").agg(F.max_by("next", "start").alias("next"))
    jumps = stored(last.join(found.select("file", F.col("run").alias("to"), F.col("start").alias("next")), ["file", "next"])
                   .select("file", "run", "to", F.col("next").alias("entry")), "jumps")
    roots = found.where("start = 0").select("file", "run")
    reached, hops, count = roots, jumps.select("file", "run", "to"), roots.count()
    while not jumps.isEmpty():
        # After each round the hops are twice as long, and so is the chain that was followed.
        reached = stored(reached.unionByName(
            reached.join(hops, ["file", "run"]).select("file", F.col("to").alias("run"))).distinct(), "reached")
        before, count = count, reached.count()
        if count == before:
            break
        hops = stored(hops.join(hops.select("file", F.col("run").alias("to"), F.col("to").alias("far")), ["file", "to"])
                      .select("file", "run", F.col("far").alias("to")), "hops")
    entries = roots.withColumn("entry", F.lit(0)).unionByName(
        jumps.join(reached, ["file", "run"]).select("file", F.col("to").alias("run"), "entry"))
    records = found.join(entries, ["file", "run"]).where("start >= entry").select("id", F.col("id").alias("record"))
    marked = found.join(records, "id", "left")
    within = Window.partitionBy("file").orderBy("start")
    doubtful = marked.where("record is null").select("file").distinct()
    return (marked.join(doubtful, "file", "left_semi")
            .select("id", "record", F.last("record", ignorenulls=True).over(within).alias("around"))
            .where("record is null").select("id", F.col("around").alias("record")))


def _parsed(records: DataFrame) -> DataFrame:
    head = _head()
    body = F.col("value").cast("binary")
    return records.select(head.alias("head"), F.substring(
        body, F.octet_length(head) + len(BLANK) + 1, header("Content-Length", head).try_cast("int")).alias("block"))


def page_records(records: DataFrame) -> DataFrame:
    """Pages from records: ``page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest``.

    Size and digest are those of the payload as read.  A revisit has no payload of its
    own and states those of the page it refers to.
    """
    http = F.substring_index(F.decode("block", "iso-8859-1"), BLANK, 1)
    payload = F.substring(F.col("block"), F.length(http) + len(BLANK) + 1, F.octet_length("block"))
    revisit = F.col("record_type") == "revisit"

    def page(name: str) -> Column:
        return F.nullif(F.regexp_extract(header(name), rf"<{PAGE_URN}(.*)>", 1), F.lit("")).cast("long")

    return records.select(
        page("WARC-Record-ID").alias("page_id"), header("WARC-Target-URI").alias("url"),
        header("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        header("WARC-Payload-Digest").alias("stated"), header("Content-Length", http).cast("long").alias("size"),
        payload.alias("payload")).select(
        "page_id", "url", "record_type", "refers_to", F.when(~revisit, F.col("payload")).alias("payload"),
        F.when(revisit, F.col("size")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("stated", ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"))
