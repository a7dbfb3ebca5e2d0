"""Exact duplicates: group by a 128-bit content hash, then compare bytes inside the groups.

Everything stays in DataFrame functions. Groups are built from ids and hashes alone. Texts
move once, after each task has reduced its own copies to one, to show that equal hashes mean
equal bytes; texts that share a hash by chance form groups of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.tables import materialize

# Hexadecimal digits of a content hash: 128 bits.
HASH_DIGITS = 32
# Groups that hold more than one row in so many are joined by broadcast; there are fewer of them.
HOT_SHARE = 1_000


def content_rows(docs: DataFrame, hash_digits: int = HASH_DIGITS) -> DataFrame:
    """doc_id, row number, text_sha256, hash and variant of every document.

    ``variant`` tells apart different texts with one hash and is 0 where there is none.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_sha256", F.sha2("text", 256))
    texts = texts.withColumn("hash", F.left("text_sha256", F.lit(hash_digits)))
    contents = texts.select("hash", "text").distinct()
    colliding = materialize(contents.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n"),
                            "hash-collisions")
    variant = F.lit(0).cast("long")
    if not colliding.isEmpty():
        variants = materialize(contents.join(colliding, "hash", "left_semi")
                               .withColumn("number", F.monotonically_increasing_id() + 1), "colliding-texts")
        texts, variant = texts.join(variants, ["hash", "text"], "left"), F.coalesce("number", variant)
    return texts.select("doc_id", F.monotonically_increasing_id().alias("row"), "text_sha256", "hash",
                        variant.alias("variant"))


def exact_duplicates(docs: DataFrame, keep: str = "smallest", hash_digits: int = HASH_DIGITS) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every document.

    Documents with the same text, byte for byte, are a group. One row of each stays: that
    with the smallest (or ``largest``) id. A null text counts as empty. Of rows repeating
    an id, one stays. A null id only stays if the whole group has none. Other columns are
    ignored; an empty table gives no rows.
    """
    rows = materialize(content_rows(docs, hash_digits), "contents")
    key = ["hash", "variant"]
    best, by = (F.min, F.min_by) if keep == "smallest" else (F.max, F.max_by)
    groups = materialize(
        rows.groupBy(*key).agg(best("doc_id").alias("keep_id"), F.coalesce(by("row", "doc_id"), F.max("row")).alias("keep_row"),
                               F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") > 1), "copies")
    # Rows of very large groups find them by broadcast and are then dealt by row number, so
    # that no task gets a whole group. All others meet their group by hash.
    found = F.struct("keep_id", "keep_row", "group_size")
    hot = groups.where(F.col("group_size") * HOT_SHARE > rows.count()).select(*key, found.alias("hot"))
    cold = groups.join(hot, key, "left_anti").select(F.col("hash").alias("probe"), "variant", found.alias("cold"))
    joined = (rows.join(F.broadcast(hot), key, "left")
              .withColumn("probe", F.when(F.col("hot").isNull(), F.col("hash")).otherwise(F.col("row").cast("string")))
              .join(cold, ["probe", "variant"], "left").withColumn("copies", F.coalesce("hot", "cold")))
    alone = F.col("copies").isNull()
    return joined.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("copies.keep_id")).alias("keep_id"),
        F.coalesce("copies.group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("copies.keep_row"))).alias("kept"), "text_sha256")
