"""Post tables: the raw collector schema, typing, rejects and current posts.

Raw posts arrive as strings.  ``type_posts`` applies the fixed post schema
and tags each row with a reject reason; ``current_posts`` keeps, per valid
id, the version with the latest ``fetched_at`` (the upsert result).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flock.functions.text import _col

RAW_POST_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_id_str", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("nlikes", T.StringType()),
    T.StructField("nretweets", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])
RAW_POST_COLUMNS = [f.name for f in RAW_POST_SCHEMA.fields]

POST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_id_str", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("nlikes", T.LongType()),
    T.StructField("nretweets", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])
POST_COLUMNS = [f.name for f in POST_SCHEMA.fields]

DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it arrives in
    fewer splits than that.

    A Parquet file with one row group is one split however large it is, and
    the per-row text work before the first shuffle would then run on one
    core.  Inputs with enough splits (any large table) are left alone, so
    this adds no shuffle at scale.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def read_raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw posts under the fixed collector schema (extra columns ignored)."""
    return read_table(spark, tables_dir, "posts").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_POST_SCHEMA.fields])


def parse_digits(c, max_digits: int | None = None) -> Column:
    """A string of ASCII digits (edge spaces allowed) as bigint, else null.

    Values beyond the signed 64-bit range become null rather than failing.
    """
    t = F.trim(_col(c))
    shape = r"^[0-9]{1,%d}\z" % max_digits if max_digits else r"^[0-9]+\z"
    return F.when(t.rlike(shape), t.try_cast("bigint"))


def parse_post_id(c) -> Column:
    """A post id: 1 to 19 ASCII digits within the signed 64-bit range, else null."""
    return parse_digits(c, 19)


def parse_date(c) -> Column:
    """'yyyy-MM-dd HH:mm:ss' read as UTC, whatever the session zone; else null."""
    c = _col(c)
    return F.when(
        c.rlike(_DATE_SHAPE),
        F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(DATE_FORMAT + " Z")))


def format_date(c) -> Column:
    """A timestamp printed as UTC 'yyyy-MM-dd HH:mm:ss', whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(_col(c), F.current_timezone()), DATE_FORMAT)


def id_reject_reason(raw_id) -> Column:
    """'null_id', 'bad_id' or null for a usable id."""
    raw_id = _col(raw_id)
    return (F.when(raw_id.isNull(), F.lit("null_id"))
            .when(parse_post_id(raw_id).isNull(), F.lit("bad_id")))


def typed_columns(raw: DataFrame) -> list[Column]:
    """The typed post columns computed from raw string columns."""
    return [
        parse_post_id("id").alias("id"),
        F.col("created_at"),
        parse_date("date").alias("date"),
        F.col("tweet"),
        parse_digits("user_id").alias("user_id"),
        F.col("user_id_str"),
        F.col("username"),
        parse_digits("nlikes").alias("nlikes"),
        parse_digits("nretweets").alias("nretweets"),
        F.col("lang"),
        F.col("fetched_at"),
    ]


def type_posts(raw: DataFrame) -> DataFrame:
    """All raw rows typed, with ``reject_reason`` (null for usable rows).

    Columns of ``raw`` beyond the post schema (such as a copy of the raw id)
    are kept at the end.
    """
    extra = [c for c in raw.columns if c not in RAW_POST_COLUMNS]
    return raw.select(*typed_columns(raw), *extra, id_reject_reason("id").alias("reject_reason"))


def ingest_posts(raw: DataFrame) -> DataFrame:
    """Typed posts with a usable id; repeats stay as they are."""
    return raw.filter(parse_post_id("id").isNotNull()).select(*typed_columns(raw))


def rejected_posts(raw: DataFrame) -> DataFrame:
    """Raw rows whose id is null or unusable, with the reason."""
    reason = id_reject_reason("id")
    return raw.filter(reason.isNotNull()).select(*RAW_POST_COLUMNS, reason.alias("reason"))


def latest_versions(posts: DataFrame, key: str = "id", version: str = "fetched_at") -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    A single aggregation on the key (partial on the map side, so exact
    copies collapse before the shuffle).  Ties on ``version`` are copies, and
    the struct comparison makes the choice deterministic anyway.
    """
    others = [c for c in posts.columns if c not in (key, version)]
    latest = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_v")
    return (posts.groupBy(key).agg(latest)
            .select(key, *[F.col(f"_v.{c}").alias(c) for c in [version] + others])
            .select(*posts.columns))


def current_posts(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed posts holding, per valid id, the latest fetched version.

    ``columns`` prunes the table before the shuffle (id and fetched_at are
    always kept); the version choice depends on fetched_at alone.
    """
    typed = ingest_posts(raw)
    if columns:
        keep = ["id"] + [c for c in columns if c not in ("id", "fetched_at")] + ["fetched_at"]
        typed = typed.select(*keep)
    return latest_versions(typed)


def read_current_posts(spark: SparkSession, tables_dir: str,
                       columns: list[str] | None = None) -> DataFrame:
    """Current posts of ``<tables_dir>/posts.parquet``, optionally pruned."""
    return current_posts(read_raw_posts(spark, tables_dir), columns)
