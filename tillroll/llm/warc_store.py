"""Content-addressed web archive: payloads stored once, exact record headers beside them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from tillroll.session import checkpoint_root

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _field(headers: Column, name: str) -> Column:
    """Value of one header line, null if the record has none."""
    return F.nullif(F.regexp_extract(headers, rf"\n{name}: ([^\r\n]*)", 1), F.lit(""))


def write_archive(pages: DataFrame, folder: str, min_revisit: int = 1000,
                  written: dt.datetime | None = None) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``.

    ``folder/payloads`` holds each distinct payload once under its SHA-256
    digest and length; ``folder/headers`` holds the header block of every
    record exactly as it stands in a WARC file, with the digest it refers to.
    Of records with equal payloads of at least ``min_revisit`` bytes, the one
    with the largest page id is a response and the others revisit it; shorter
    payloads are always responses.  Rows with that largest id are all
    responses; null ids come before all others.  Null html is an empty
    payload, a null url an empty target.  All records are dated ``written`` (UTC; by
    default now).

    Payload bytes are moved only once, for the row that represents them; which
    row that is comes from a narrow aggregate, so a payload shared by very many
    pages makes no large group.
    """
    written = written or dt.datetime.now(dt.timezone.utc)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("bigint"), F.coalesce("url", F.lit("")).alias("url"),
                        payload.alias("payload")) \
        .withColumns({"sha256": F.sha2("payload", 256), "sha1": F.sha1("payload"),
                      "bytes": F.length("payload").cast("bigint")})
    checkpoint_root(pages.sparkSession)
    thin = rows.drop("payload").checkpoint()
    owners = thin.groupBy("sha256", "bytes", "page_id").count().groupBy("sha256", "bytes") \
        .agg(F.max(F.struct("page_id", "count")).alias("last")) \
        .select("sha256", "bytes", F.col("last.page_id").alias("owner"), F.col("last.count").alias("rows")) \
        .checkpoint()
    same = [F.col("r.sha256") == F.col("o.sha256"), F.col("r.page_id").eqNullSafe(F.col("o.owner"))]
    payloads = rows.alias("r").join(owners.alias("o"), same, "left_semi").select("sha256", "bytes", "payload")
    if not owners.where("rows > 1").isEmpty():  # repeated rows hold their payload twice
        payloads = payloads.dropDuplicates(["sha256"])
    payloads.write.option("compression", "zstd").parquet(f"{folder}/payloads")

    revisit = (F.col("bytes") >= min_revisit) & ~F.col("page_id").eqNullSafe(F.col("owner"))
    target = F.regexp_replace("url", r"[\r\n]+", " ")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                 F.lit(">")),
        F.lit(f"WARC-Date: {written:%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("owner").cast("string"),
                                 F.lit(f">{CRLF}WARC-Profile: {REVISIT_PROFILE}"))),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")),
    ]
    thin.join(owners.drop("rows"), ["sha256", "bytes"]) \
        .select(F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2)).alias("headers"), "sha256", "bytes") \
        .write.parquet(f"{folder}/headers")


def read_archive(headers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Rebuild every record from its headers and the payload that they name.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest`` (SHA-1), ``payload_bytes``, ``payload`` (in full, also
    for revisits) and ``record`` (the bytes of the WARC record; a revisit has
    no block).  Each payload's digests are computed anew, and the job fails if
    they differ from the stored ones.
    """
    sound = (F.sha2("payload", 256) == F.col("sha256")) & (F.length("payload") == F.col("bytes"))
    checked = payloads.select("sha256", "bytes", F.when(sound, F.col("payload")).otherwise(F.raise_error(
        F.concat(F.lit("damaged payload "), F.col("sha256"))).cast("binary")).alias("payload"))
    checked = checked.withColumn("digest", F.sha1("payload"))
    block = F.when(_field(F.col("headers"), "WARC-Type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    number = lambda name: F.regexp_extract(_field(F.col("headers"), name), r"(-?\d+)>$", 1)
    return headers.join(checked, ["sha256", "bytes"]).select(
        F.nullif(number("WARC-Record-ID"), F.lit("")).cast("bigint").alias("page_id"),
        F.coalesce(_field(F.col("headers"), "WARC-Target-URI"), F.lit("")).alias("url"),
        _field(F.col("headers"), "WARC-Type").alias("record_type"),
        F.nullif(number("WARC-Refers-To"), F.lit("")).cast("bigint").alias("refers_to"),
        F.col("digest").alias("payload_digest"), F.col("bytes").alias("payload_bytes"), "payload",
        F.concat(F.col("headers").cast("binary"), block, F.lit((CRLF * 2).encode())).alias("record"))
