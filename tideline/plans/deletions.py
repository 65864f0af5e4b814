"""A table of stored posts that honours the feed's deletion notices.

A notice names a post id and withdraws every post carrying it, whether the
notice arrives before or after the post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tideline.functions import payload as P
from tideline.operators.posts import read_payloads, readable_posts
from tideline.session import new_work_dir
from tideline.sinks.keyed import VersionedTable
from tideline.sinks.tables import store_rows

POSTS_SCHEMA = StructType([
    StructField("message_id", LongType()), StructField("publish_time", TimestampType()),
    StructField("author_id", LongType()), StructField("post_id", LongType()),
    StructField("text", StringType()), StructField("lang", StringType())])
NOTICES_SCHEMA = StructType([StructField("post_id", LongType())])


def posts_with_ids(posts: DataFrame) -> DataFrame:
    """Readable posts with their own id (null unless a 64-bit integer), copies kept."""
    return readable_posts(posts).select("message_id", "publish_time", "author_id",
                                        P.bigint_field(F.col("obj"), "$.id").alias("post_id"), "text", "lang")


def withdrawn_ids(posts: DataFrame) -> DataFrame:
    """The post ids that deletion notices name.

    Only payloads that may hold the key ``delete``, as it is or with escaped
    letters, are parsed.
    """
    maybe = F.col("payload").contains("delete") | F.col("payload").contains("\\u")
    named = P.bigint_field(F.col("obj"), "$.delete.status.id")
    return (read_payloads(posts.filter(maybe)).filter(F.col("readable")).select(named.alias("post_id"))
            .filter(F.col("post_id").isNotNull()).distinct())


class StoredPosts:
    """Posts kept under ``base``, merged in increments of the feed."""

    def __init__(self, spark: SparkSession, base: str):
        self.table = VersionedTable(spark, base, POSTS_SCHEMA, ["post_id"])

    def merge(self, posts: DataFrame) -> DataFrame:
        """Add an increment's posts, drop all that any notice so far withdraws, and return the stored posts.

        The order of increments and repeated ones make no difference.
        """
        notices = store_rows(withdrawn_ids(posts), new_work_dir(self.table.spark, "withdrawn"))
        new = posts_with_ids(posts)
        withdrawn = self.table.read_parts("withdrawn", NOTICES_SCHEMA).unionByName(notices)
        touched = self.table.touched(new.select("post_id").unionByName(notices))
        kept = (self.table.read(touched).unionByName(new).join(withdrawn, "post_id", "left_anti")
                .dropDuplicates(["message_id"]))
        self.table.write_next(kept, touched, {"withdrawn": notices})
        return self.table.read()
