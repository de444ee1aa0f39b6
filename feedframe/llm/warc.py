"""Write pages as WARC archives and read them back, wherever a payload may hide a record.

Records are written by Spark's text writer with the WARC record end as line separator,
so the archives are plain WARC files in any store that Spark writes to.

Reading cuts the files at each ``WARC/1.0`` line, which payloads may contain too. Each cut
is only a candidate: its header's length says where the next record would begin. Tasks
emit these successor offsets, and pointer jumping from each file's start finds the
candidates that a chain of records reaches. All others lie inside a payload, and their
text is put back into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.llm.storage import narrow_side, stored

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORDS_PER_FILE = 4096
#: Names the kind of revisit in which the payload is the same.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000) -> None:
    """Write one record for each row of ``pages(page_id, url, html)``, which has distinct page_ids.

    Of equal payloads of at least ``least_bytes``, the page with the largest id gets a
    response record with the payload, and the others a revisit record that names it.
    Null html is an empty payload. Control characters in a URL are percent-encoded, and a
    null URL is left out.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumns({"digest": F.sha1("html"), "bytes": F.octet_length("html").cast("long")})
    repeated = stored(rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
                      .where("n > 1").select("digest", "first"), "warc_repeated_payloads")
    rows = rows.join(narrow_side(repeated), "digest", "left")
    revisit = F.col("first").isNotNull() & (F.col("first") != F.col("page_id"))
    uri = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    written = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = F.concat(
        F.lit(MAGIC), F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"), F.lit(">\r\nWARC-Date: "), written,
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), uri), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest", F.lit("\r\nX-Payload-Length: "), F.col("bytes").cast("string"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(f">\r\nWARC-Profile: {SAME_PAYLOAD}"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "))
    body = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("html")))
    (rows.select(F.concat(head, F.octet_length(body).cast("string"), F.lit(END), body))
     .write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _field(head: Column, name: str) -> Column:
    found = F.regexp_extract(head, rf"(?:^|\r\n){name}: ([^\r]*)", 1)
    return F.when(found != "", found)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, payload, payload_bytes, payload_digest, record_type, refers_to`` of each record.

    Length and digest are those of the full payload: computed from the record's payload,
    and for revisit records, which have none, taken from their header.
    """
    cuts = (spark.read.option("lineSep", MAGIC).text(path)
            .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("row")))
    head = F.substring_index("value", END, 1)
    # Stored, as another scan may split the files in other places and number the cuts anew.
    cuts = stored(cuts.withColumns({
        "size": F.octet_length("value"),
        "length": (F.octet_length(head) + F.lit(len(END)) + _field(head, "Content-Length").try_cast("long") + len(END) + len(MAGIC))}),
        "warc_cuts", compression="zstd")
    order = Window.partitionBy("file").orderBy("block", "row")
    narrow = (cuts.select("file", "block", "row", "length", (F.sum(F.col("size") + len(MAGIC)).over(order) - F.col("size") - len(MAGIC)).alias("at"))
              .withColumn("next", F.col("at") + F.col("length")))
    # The text before the first mark is empty, so that each file's first record begins after one mark.
    narrow = stored(narrow.select("file", "block", "row", "at", "next"), "warc_candidates")
    starts = _reachable(narrow)
    owner = F.last(F.when(F.col("start"), F.col("row")), ignorenulls=True).over(order)
    inner = stored(narrow.join(starts.withColumn("start", F.lit(True)), ["file", "at"], "left")
                   .select("row", owner.alias("record"), "start").where("start is null").select("row", "record"), "warc_inner_parts")
    # Only records with a mark inside have parts to put together; all others stay in the task that reads them.
    split = inner.where("record is not null")
    split = stored(split.union(split.select("record", "record")).distinct(), "warc_split_records")
    other = stored(inner.select("row").union(split.select("row")).distinct(), "warc_parts")
    parts = (cuts.join(narrow_side(split), "row").groupBy("record")
             .agg(F.sort_array(F.collect_list(F.struct("block", "row", "value"))).alias("parts")))
    records = (cuts.join(narrow_side(other), "row", "left_anti").select(F.col("value").alias("text"))
               .union(parts.select(F.array_join(F.transform("parts", lambda p: p["value"]), MAGIC))))
    head = F.substring_index("text", END, 1)
    records = records.select(head.alias("head"), F.expr(
        f"substring(text, length(substring_index(text, '\\r\\n\\r\\n', 2)) + {len(END) + 1})").alias("rest"))
    records = records.withColumn("payload", F.expr("left(rest, greatest(0, length(rest) - 4))"))
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).cast("long")
    refers = number(_field(F.col("head"), "WARC-Refers-To"))
    return records.select(
        number(_field(F.col("head"), "WARC-Record-ID")).alias("page_id"), F.when(refers.isNull(), F.col("payload")).alias("payload"),
        F.when(refers.isNull(), F.octet_length("payload")).otherwise(_field(F.col("head"), "X-Payload-Length").cast("long")).cast("long").alias("payload_bytes"),
        F.when(refers.isNull(), F.sha1("payload")).otherwise(F.substring(_field(F.col("head"), "WARC-Payload-Digest"), 6, 40)).alias("payload_digest"),
        _field(F.col("head"), "WARC-Type").alias("record_type"), refers.alias("refers_to"))


def _reachable(candidates: DataFrame) -> DataFrame:
    """``file, at`` of the candidates on the chain of records from each file's start.

    Each round doubles the jumps, so the rounds grow with the logarithm of a file's records.
    """
    jumps = candidates.where("next is not null").select("file", "at", "next")
    reached = candidates.where(F.col("at") == len(MAGIC)).select("file", "at")
    count = reached.count()
    while True:
        landed = reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        known = candidates.select("file", "at")
        reached = stored(reached.union(landed.join(known, ["file", "at"], "left_semi")).distinct(), "warc_reached")
        before, count = count, reached.count()
        if count == before:
            return reached
        on = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("then"))
        jumps = stored(jumps.join(on, ["file", "next"]).select("file", "at", F.col("then").alias("next")), "warc_jumps")
