"""Fixity audit of replicated web archives with Merkle trees.

A leaf is the digest of a record. Above it, every node digests the nodes of an ordered range of
offsets, and each level's ranges are ``FANOUT`` times as long as those below. Replicas are equal
where their roots are. Elsewhere, only the branches that differ are followed down to the
records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage_table

LEAF_RANGE = 1 << 17  # bytes of an archive under one node of the lowest level
FANOUT = 16
ARCHIVE_BYTES = 1 << 26  # size that archives are cut to, about


def warc_records(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Pages as WARC records, laid out in archives: ``archive, offset, length, page_id, record``.

    Null urls and pages are empty. Pages are dealt to archives by hash and sorted by id, then
    url, then page; repeated rows follow each other. The layout needs ids and lengths alone.
    """
    html = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    url = F.coalesce(F.col(url_column), F.lit(""))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x-page:"),
                    F.coalesce(F.col(id_column).cast("string"), F.lit("")), F.lit(">\r\nWARC-Target-URI: "), url,
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.length(html).cast("string"), F.lit("\r\n\r\n"))
    record = F.concat(head.cast("binary"), html, F.lit("\r\n\r\n").cast("binary"))
    rows = pages.select(F.col(id_column).alias("page_id"), record.alias("record")).withColumn("length", F.length("record").cast("long"))
    total = rows.agg(F.sum("length")).first()[0] or 0
    rows = rows.withColumn("archive", F.pmod(F.xxhash64("page_id"), F.lit(-(-total // archive_bytes) or 1)))
    order = Window.partitionBy("archive").orderBy("page_id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("archive", F.coalesce(F.sum("length").over(order), F.lit(0)).alias("offset"), "length", "page_id", "record")


def _node(children: Column) -> Column:
    """Digest of an array of ``offset, digest``, in order of their offsets."""
    return F.sha2(F.array_join(F.transform(F.array_sort(children), lambda x: F.concat_ws(":", x["at"].cast("string"), x["digest"])), ",").cast("binary"), 256)


def merkle_tree(records: DataFrame) -> list[DataFrame]:
    """Levels of each archive's tree, from the records up to the root: ``archive, at, digest``.

    ``at`` is a record's offset, or the number of a node's range. Records of equal offset, which
    no sound archive has, count together. A range holds few records, as each has a header, so
    no task gathers an archive.
    """
    leaves = records.select("archive", F.col("offset").alias("at"), F.sha2("record", 256).alias("digest"))
    levels = [stage_table(leaves.groupBy("archive", "at").agg(F.array_join(F.array_sort(F.collect_list("digest")), "").alias("digest")))]
    span, last = LEAF_RANGE, levels[0].agg(F.max("at")).first()[0] or 0
    while True:
        parent = F.floor(F.col("at") / span).alias("range")
        levels.append(stage_table(levels[-1].groupBy("archive", parent).agg(
            _node(F.collect_list(F.struct("at", "digest"))).alias("digest")).withColumnRenamed("range", "at")))
        last //= span
        if not last:
            return levels
        span = FANOUT


def fixity_audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas: ``archive, offset, fault``.

    Both have ``archive, offset, record``. ``fault`` is ``altered``, ``missing`` (from the
    replica) or ``added``. Equal replicas give no rows. A null record is an altered one if the
    other replica's isn't null.
    """
    trees = merkle_tree(original), merkle_tree(replica)
    height = max(map(len, trees))
    for tree in trees:
        while len(tree) < height:  # the shorter tree's root, as the only range of a longer level
            tree.append(stage_table(tree[-1].groupBy("archive", F.floor(F.col("at") / FANOUT).alias("range")).agg(
                _node(F.collect_list(F.struct("at", "digest"))).alias("digest")).withColumnRenamed("range", "at")))
    suspect = None
    for level in range(height - 1, -1, -1):
        one, other = (tree[level] for tree in trees)
        if suspect is not None:
            span = LEAF_RANGE if level == 0 else FANOUT
            branch = suspect.select("archive", F.col("at").alias("range"))
            one, other = (x.withColumn("range", F.floor(F.col("at") / span)).join(branch, ["archive", "range"], "left_semi")
                          .drop("range") for x in (one, other))
        suspect = stage_table(
            one.withColumnRenamed("digest", "was").join(other.withColumnRenamed("digest", "now"), ["archive", "at"], "full")
            .where("not was <=> now"))
    fault = F.when(F.col("now").isNull(), "missing").when(F.col("was").isNull(), "added").otherwise("altered")
    return suspect.select("archive", F.col("at").alias("offset"), fault.alias("fault"))
