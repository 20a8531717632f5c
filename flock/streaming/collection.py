"""From search requests to published posts: the whole collection flow as one stream."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flock.operators import routing
from flock.plans.snapshots import BatchLog
from flock.sources import messages
from flock.sources.posts import parse_date
from flock.streaming.jobs import publish_batch, run, writer


class Topic(Protocol):
    """Where batches of messages (``key_id``, ``value``) are published and read again."""

    def publish(self, batch: DataFrame, batch_id: int) -> None: ...

    def read(self) -> DataFrame: ...


class FolderTopic:
    """A topic in a shared folder.  A batch that is published again replaces its earlier messages."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = BatchLog(spark, root)

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        self.log.write(batch.select("key_id", "value"), batch_id)

    def read(self) -> DataFrame:
        return self.log.read("key_id string, value string").select("key_id", "value")


class KafkaTopic:
    """A Kafka topic.  A batch that is published again repeats its messages under the same keys."""

    def __init__(self, spark: SparkSession, servers: str, name: str):
        self.spark, self.servers, self.name = spark, servers, name

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, self.servers, self.name)

    def read(self) -> DataFrame:
        found = (self.spark.read.format("kafka").option("kafka.bootstrap.servers", self.servers)
                 .option("subscribe", self.name).load())
        return found.select(F.col("key").cast("string").alias("key_id"), F.col("value").cast("string").alias("value"))


def serve_search_requests(spark: SparkSession, requests: DataFrame, history: DataFrame, posts: DataFrame, topic: Topic,
                          out_root: str, lang: str = "pt", since: str = "2021-06-26 00:00:00",
                          stop_after: int | None = None) -> StreamingQuery:
    """Admit each requested term once, find its posts and publish one message per term and post.

    ``requests`` is the request topic as a stream, ``history`` the terms known
    so far, ``posts`` the current posts.  Requests that can't be decoded go to
    ``<out>/rejects``; ``<out>/history`` starts as ``history`` and gains the terms
    of each batch.  Posts are searched for new terms only, in one pass for all
    terms of a batch.

    A batch that was interrupted runs again from the start: it admits the same
    terms, because it ignores its own entry in the history, and publishes the
    same messages.  ``published_posts`` reads a message sent twice once.
    """
    known, rejects = BatchLog(spark, f"{out_root}/history"), BatchLog(spark, f"{out_root}/rejects")
    columns = ["seq", "term", "lang", "since"]
    known.write(history.select(*columns), -1)
    wanted = posts.filter((F.col("lang") == lang) & (F.col("date") >= parse_date(F.lit(since))))

    def batch(df: DataFrame, batch_id: int) -> None:
        decoded = messages.decode_request_messages(df).persist()
        rejects.write(messages.rejected(decoded, ["partition", "offset"]), batch_id)
        new = routing.admit_new_terms(messages.accepted(decoded, ["offset", "search_str"]),
                                      known.read_before(batch_id, "seq bigint, term string, lang string, since timestamp"))
        known.write(new.select("seq", "term", F.lit(lang).alias("lang"), parse_date(F.lit(since)).alias("since")), batch_id)
        decoded.unpersist()
        terms = known.read().filter(F.col("batch_id") == batch_id).select("term")
        if not terms.isEmpty():
            topic.publish(messages.encode_term_posts(routing.route_posts(wanted, terms, messages.POST_MESSAGE_FIELDS)), batch_id)

    return run(writer(requests, f"{out_root}/_checkpoint", batch), stop_after)


def published_posts(topic: Topic) -> DataFrame:
    """The posts on a topic with the term each was published for: one row per term and post."""
    return messages.decode_term_posts(topic.read())
