"""WARC archives: write pages as records, and audit copies of archives with Merkle trees.

Record digests are hashed together by ranges of offsets, ranges by wider ranges, up to one
root for each archive. Two copies are compared from the roots down: only ranges whose hashes
differ are opened, so an audit of intact copies ends at the roots, and damage is located to the
record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstats.llm.corpus import saved

PAGES_PER_ARCHIVE = 1000
RANGE_BYTES = 65_536
FANOUT = 16


def warc_records(pages: DataFrame, captured_at: str = "1970-01-01T00:00:00Z", per_archive: int = PAGES_PER_ARCHIVE) -> DataFrame:
    """(archive, offset, record): each page (page_id, url, html) as the bytes of a WARC record.

    Archives hold ``per_archive`` consecutive page ids, records in their order; ``offset`` is
    the record's place in its archive. A null url or html is written as empty. Pages without id
    are filed by a hash of their content.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    place = F.coalesce(F.col("page_id").cast("long"), F.xxhash64("url", "html"))
    digest = F.md5(F.to_json(F.struct("page_id", "url", "html")))
    name = F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                    F.lit(f"\r\nWARC-Date: {captured_at}\r\nWARC-Record-ID: <urn:uuid:"), name,
                    F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "), F.length(body).cast("string"), F.lit("\r\n\r\n"))
    records = pages.select(F.floor(place / per_archive).alias("archive"), place.alias("_place"),
                           F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8")).alias("record"))
    before = Window.partitionBy("archive").orderBy("_place", "record").rowsBetween(Window.unboundedPreceding, -1)
    return records.select("archive", F.coalesce(F.sum(F.length("record")).over(before), F.lit(0)).alias("offset"), "record")


def record_digests(records: DataFrame) -> DataFrame:
    """(archive, offset, digest) with the SHA-256 of every record's bytes; null bytes count as none."""
    return records.select("archive", F.col("offset").cast("long"),
                          F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("digest"))


def merkle_levels(digests: DataFrame, levels: int) -> list[DataFrame]:
    """(archive, node, hash) for each level, widest ranges last.

    A node of the first level covers ``RANGE_BYTES`` of an archive, one of a later level
    ``FANOUT`` nodes below. Its hash is that of its children's places and hashes in order.
    """
    def hashed(place: str, value: str) -> Column:
        children = F.transform(F.array_sort(F.collect_list(F.struct(place, value))), lambda c: F.concat_ws(":", c[place], c[value]))
        return F.sha2(F.concat_ws("|", children), 256).alias("hash")

    found = [digests.groupBy("archive", F.floor(F.col("offset") / RANGE_BYTES).alias("node")).agg(hashed("offset", "digest"))]
    for _ in range(levels):
        found.append(found[-1].groupBy("archive", F.floor(F.col("node") / FANOUT).alias("node")).agg(hashed("node", "hash")))
    return found


def audit_copies(original: DataFrame, copy: DataFrame) -> DataFrame:
    """The records (archive, offset, record) in which ``copy`` differs from ``original``.

    One row for each archive and offset with what is wrong (``altered``, ``missing`` from the
    copy, or ``unexpected`` there) and both digests. Equal copies and empty tables give no row. A
    record that a table repeats is compared with all its repetitions.
    """
    sides = [saved(record_digests(side), "record-digests") for side in (original, copy)]
    longest = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides)
    levels = 0
    while longest >= RANGE_BYTES * FANOUT**levels:
        levels += 1
    trees = [merkle_levels(side, levels) for side in sides]

    suspects = None
    for one, other in zip(reversed(trees[0]), reversed(trees[1])):
        if suspects is not None:
            parent = F.floor(F.col("node") / FANOUT)
            one, other = (side.withColumn("parent", parent).join(suspects, ["archive", "parent"], "left_semi").drop("parent")
                          for side in (one, other))
        differing = (one.join(other.withColumnRenamed("hash", "other"), ["archive", "node"], "full_outer")
                     .where(~F.col("hash").eqNullSafe(F.col("other"))))
        suspects = saved(differing.select("archive", F.col("node").alias("parent")), "differing-ranges")

    digests = F.array_join(F.array_sort(F.collect_list("digest")), ",")
    expected, found = (side.withColumn("parent", F.floor(F.col("offset") / RANGE_BYTES))
                       .join(suspects, ["archive", "parent"], "left_semi").groupBy("archive", "offset").agg(digests.alias(name))
                       for side, name in zip(sides, ("expected", "found")))
    damage = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "unexpected").otherwise("altered")
    return (expected.join(found, ["archive", "offset"], "full_outer").where(~F.col("expected").eqNullSafe(F.col("found")))
            .select("archive", "offset", damage.alias("damage"), "expected", "found"))
