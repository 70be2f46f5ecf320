"""An archive of delivered readings, bucketed so that billing never has to reshuffle them.

Deduplication, the agreement join and bill aggregation all need an account's readings co-located. The archive
shuffles each delivery once, on write, into buckets by account, fuel and salt. Spark uses that bucketing to run
all three steps without a shuffle. Most accounts have one salt value. A hot account gets more, in proportion to its
share of rows. Salts are assigned by meter point and day, so all versions of a reading stay in the same bucket.
"""

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, pmod, struct, try_divide

from tallywatt.functions.clock import DAY, clamped_time_bucket
from tallywatt.operators.skew import Salting, SketchedSalting
from tallywatt.schemas import INPUT_SCHEMAS
from tallywatt.sources.files import FileSystemClient

BUCKET_KEY = ("account_id", "fuel", "salt")

_LAYOUT_FILE = "layout.json"
_DATA_DIR = "readings"
_PARTITION_SECONDS = 32 * DAY


class DeliveryArchive:
    """An append-only directory of deliveries. The first write fixes its bucket count and salts.

    The layout is stored with the data, so any application can open it, with or without a metastore. A delivery added
    twice is treated as an ordinary duplicate, so an interrupted write is safe to retry. Use ``balance`` to detect when
    the portfolio has outgrown the layout, and ``jobs.archived.repack_archive`` to build a new one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._files = FileSystemClient(spark, path)

    def lay_out_for(
        self, readings_df: DataFrame, num_buckets: int | None = None
    ) -> None:
        """Initialise a new archive's bucket count and derive its salts from each account's share of ``readings_df``."""
        if not self._files.exists(_LAYOUT_FILE):
            num_buckets = num_buckets or int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            hot_keys = SketchedSalting(readings_df, partitions=num_buckets).hot
            self._files.publish_text(
                _LAYOUT_FILE,
                json.dumps({"buckets": num_buckets, "hot": list(hot_keys.items())}),
            )

    def add(self, readings_df: DataFrame, num_buckets: int | None = None) -> None:
        """Append ``meter_readings`` rows. A new archive uses ``num_buckets``, by default the shuffle partition count."""
        self.lay_out_for(readings_df, num_buckets)
        layout, table_name = self._layout(), self._table()
        salt = Salting(["account_id"], dict(layout["hot"])).salt(
            "meter_point", clamped_time_bucket("interval_start")
        )
        salted_df = readings_df.withColumns(
            {
                "salt": salt,
                "part": clamped_time_bucket("interval_start", _PARTITION_SECONDS),
            }
        )
        typed_df = salted_df.select(
            *(
                col(name).cast(dtype)
                for name, dtype in self.spark.table(table_name).dtypes
            )
        )
        # Repartition so that each task holds exactly one bucket and writes one file per table partition.
        typed_df.repartition(layout["buckets"], *BUCKET_KEY).write.insertInto(
            table_name
        )

    def read(self, during: Sequence[int] | None = None) -> DataFrame:
        """Read deliveries with their ``salt``, optionally only those starting in the half-open range ``during``."""
        df = self.spark.table(self._table())
        if during:
            bounds = lit(during[0]), lit(during[1] - 1)
            partition_bounds = (
                clamped_time_bucket(bound, _PARTITION_SECONDS) for bound in bounds
            )
            df = df.where(
                col("part").between(*partition_bounds)
                & col("interval_start").between(*bounds)
            )
        return df.drop("part")

    def salting(self) -> Salting:
        """Return the salting that lets a join replicate an account's rows to every bucket holding its readings."""
        return Salting(["account_id"], dict(self._layout()["hot"]), stored_as="salt")

    def balance(self) -> DataFrame:
        """Report skew per non-empty ``bucket``: its row count (``deliveries``), its ``load`` relative to an even split,
        and its ``largest_account`` with that account's row count (``largest_deliveries``). Ties go to the lowest id.

        The largest bucket determines billing runtime. Only the key columns are read, and only counts are shuffled.
        """
        num_buckets = self._layout()["buckets"]
        key_counts_df = (
            self.read()
            .groupBy(*BUCKET_KEY)
            .count()
            .withColumn("bucket", pmod(F.hash(*BUCKET_KEY), num_buckets))
        )
        account_counts_df = key_counts_df.groupBy("bucket", "account_id").agg(
            F.sum("count").alias("count")
        )
        stats_df = account_counts_df.groupBy("bucket").agg(
            F.sum("count").alias("deliveries"),
            min_by("account_id", struct(-col("count"), "account_id")).alias(
                "largest_account"
            ),
            F.max("count").alias("largest_deliveries"),
        )
        return stats_df.withColumn(
            "load",
            try_divide(col("deliveries") * num_buckets, lit(self.read().count())),
        )

    def address(self) -> str:
        """Return the fully qualified URI of the archive directory."""
        return self._files.address()

    def _layout(self) -> dict:
        if not self._files.exists(_LAYOUT_FILE):
            raise FileNotFoundError(f"No delivery has been archived in {self.path}")
        return json.loads(self._files.read_text(_LAYOUT_FILE))

    def _table(self) -> str:
        """Register the table and return its name.

        Spark reads bucketing metadata only from the catalog. The table is external, so dropping it deletes no files.
        """
        data_uri = f"{self._files.address()}/{_DATA_DIR}"
        num_buckets = self._layout()["buckets"]
        table_name = f"default.archive_{hashlib.sha256(data_uri.encode()).hexdigest()[:16]}_{num_buckets}"
        location = data_uri.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({INPUT_SCHEMAS["meter_readings"]}, salt int, part bigint)
                USING parquet PARTITIONED BY (part) CLUSTERED BY ({", ".join(BUCKET_KEY)})
                SORTED BY ({", ".join(BUCKET_KEY)}, meter_point, interval_start) INTO {num_buckets} BUCKETS
                LOCATION '{location}'"""
        )
        if self._files.exists(_DATA_DIR):
            self.spark.catalog.recoverPartitions(table_name)
        return table_name
