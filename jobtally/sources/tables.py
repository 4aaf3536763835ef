"""Reading the log and the dimensions from any Spark data source.

Files are read with the declared schema (no inference); other stores, such
as a Cassandra table through its Spark connector or a relational database
over JDBC, are read with their options and then cast to the same columns.
Only the declared columns are kept, so extra source columns never leak in.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtally.schemas import JOB_COLUMNS, TRACKING_COLUMNS, TRACKING_SCHEMA
from jobtally.session import list_names

FILE_FORMATS = {"parquet", "orc", "json", "csv", "avro"}

# Partition column of a log stored by arrival day: the date part of ``ts``.
ARRIVAL_DAY = "arrival_day"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder for rows without a stored time


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema=TRACKING_SCHEMA) -> DataFrame:
    """Keep exactly the schema's columns, cast to its types, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tracking(spark: SparkSession, paths: str | Iterable[str], fmt: str = "parquet",
                  options: dict[str, str] | None = None, by_arrival_day: bool = False) -> DataFrame:
    """The interaction log with its eight declared columns, rows exactly as stored.

    With ``by_arrival_day`` the log is a folder partitioned by ``arrival_day``
    (see :func:`append_to_log`) and that column is kept, so that the loads'
    stored-time bounds also prune whole days from the listing.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt in FILE_FORMATS:
        schema = TRACKING_SCHEMA
        if by_arrival_day:
            schema = T.StructType(TRACKING_SCHEMA.fields + [T.StructField(ARRIVAL_DAY, T.StringType(), True)])
        reader = reader.schema(schema)
    if isinstance(paths, str):
        paths = [paths]
    paths = list(paths)
    df = reader.load(paths) if paths else reader.load()
    if by_arrival_day:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRACKING_SCHEMA.fields],
                         F.col(ARRIVAL_DAY))
    return conform(df)


def stored_since(log_df: DataFrame, since: str, strict: bool = False) -> DataFrame:
    """Rows stored at (or, if ``strict``, after) ``since``, text order on ``ts``.

    A log partitioned by arrival day also gets the matching partition filter,
    so older days are never listed or opened.
    """
    cond = F.col("ts") > F.lit(since) if strict else F.col("ts") >= F.lit(since)
    out = log_df.where(cond)
    if ARRIVAL_DAY in log_df.columns:
        out = out.where(F.col(ARRIVAL_DAY) >= F.lit(since[:10]))
    return out


def append_to_log(rows: DataFrame, log_path: str, by_arrival_day: bool = False) -> None:
    """Append rows to a Parquet log; stored rows are never rewritten.

    ``by_arrival_day`` partitions the log by the day of ``ts``, which lets
    incremental loads skip every day before their watermark.
    """
    out = rows.select(*TRACKING_COLUMNS)
    writer = out.write.mode("append")
    if by_arrival_day:
        out = out.withColumn(ARRIVAL_DAY, F.substring("ts", 1, 10))
        writer = out.write.mode("append").partitionBy(ARRIVAL_DAY)
    writer.parquet(log_path)


def deliver(rows: DataFrame, log_path: str, delivery: str) -> None:
    """Store one named delivery in a log kept by arrival day; delivered again, it replaces itself.

    Repeat a delivery with the same rows. Other deliveries are never touched.
    """
    (rows.select(*TRACKING_COLUMNS, F.substring("ts", 1, 10).alias(ARRIVAL_DAY), F.lit(delivery).alias("delivery"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(ARRIVAL_DAY, "delivery").parquet(log_path))


def newest_day(spark: SparkSession, log_path: str) -> DataFrame:
    """The rows of the newest day of a log kept by arrival day, found by the names of its folders."""
    days = [unquote(name.partition("=")[2]) for name in list_names(spark, log_path) if name.startswith(f"{ARRIVAL_DAY}=")]
    newest = max((day for day in days if day != NO_DAY), default=None)
    if newest is None:
        return spark.createDataFrame([], TRACKING_SCHEMA)
    return conform(read_tracking(spark, log_path, by_arrival_day=True).where(F.col(ARRIVAL_DAY) == newest))


def read_store(spark: SparkSession, fmt: str, options: dict[str, str]) -> DataFrame:
    """The log from a non-file store (for example a Cassandra keyspace and table)."""
    return conform(spark.read.format(fmt).options(**options).load())


def read_log(spark: SparkSession, data_dir: str, tables: Iterable[str] = ("tracking",)) -> DataFrame:
    """One or more deliveries of the log stored as Parquet tables in ``data_dir``."""
    return read_tracking(spark, [table_path(data_dir, t) for t in tables])


def read_jobs(spark: SparkSession, data_dir: str, with_extra: bool = False) -> DataFrame:
    """Job dimension with ``id`` renamed to ``job_id`` and its three key columns."""
    jobs = spark.read.parquet(table_path(data_dir, "job"))
    cols = [F.col("id").cast("bigint").alias("job_id"), F.col("company_id").cast("bigint"),
            F.col("group_id").cast("bigint"), F.col("campaign_id").cast("bigint")]
    if with_extra:
        cols += [F.col("title"), F.col("created_at")]
    return jobs.select(*cols)


def read_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publisher dimension as stored (ids may repeat)."""
    return spark.read.parquet(table_path(data_dir, "master_publisher")).select(
        F.col("id").cast("bigint").alias("id"), "name", "status")


def jdbc_options(url: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None, **extra: str) -> dict[str, str]:
    """Connection options for Spark's JDBC source; credentials come from the caller."""
    opts = {"url": url}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_jobs_jdbc(spark: SparkSession, options: dict[str, str], table: str = "job",
                   partitions: int | None = None, id_bounds: tuple[int, int] | None = None) -> DataFrame:
    """Job dimension over JDBC; the database itself projects the four columns.

    With ``partitions`` and ``id_bounds`` the read is split into parallel
    range queries on ``id`` instead of one single-connection scan.
    """
    reader = spark.read.format("jdbc").options(**options)
    if partitions and id_bounds:
        reader = (reader.option("dbtable", f"(SELECT id AS job_id, company_id, group_id, campaign_id "
                                           f"FROM {table}) j")
                        .option("partitionColumn", "job_id")
                        .option("lowerBound", str(id_bounds[0]))
                        .option("upperBound", str(id_bounds[1]))
                        .option("numPartitions", str(partitions)))
    else:
        reader = reader.option("query", f"SELECT id AS job_id, company_id, group_id, campaign_id FROM {table}")
    df = reader.load()
    return df.select(*[F.col(c).cast("bigint").alias(c) for c in JOB_COLUMNS])


def read_publishers_jdbc(spark: SparkSession, options: dict[str, str], table: str = "master_publisher") -> DataFrame:
    """Distinct publisher ids over JDBC; the database computes the DISTINCT."""
    df = spark.read.format("jdbc").options(**options).option(
        "query", f"SELECT DISTINCT id AS publisher_id FROM {table}").load()
    return df.select(F.col("publisher_id").cast("bigint").alias("publisher_id"))
