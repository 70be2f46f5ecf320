"""Test helpers for building small tables and comparing results against DuckDB."""

import itertools
import json
import uuid
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tallywatt.operators.joins import BROADCAST_BYTES_SETTING
from tallywatt.operators.pricing import PriceBook
from tallywatt.schemas import INPUT_SCHEMAS, OPEN_END_EPOCH
from tallywatt.sources.files import FileSystemClient
from tallywatt.sources.table import Table

FLAT_TARIFF = "E-1R-FLAT-24-A"
DUAL_TARIFF = "E-2R-DUAL-24-A"
GAS_FLAT_TARIFF = "G-1R-FLAT-24-A"
FETCHED_AT = datetime(2025, 4, 9, tzinfo=UTC)


def at(text):
    """Convert an ISO-formatted UTC time to epoch seconds."""
    return int(datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp())


def epoch_to_datetime(seconds):
    return datetime.fromtimestamp(seconds, UTC)


def epoch_to_iso(seconds):
    return epoch_to_datetime(seconds).strftime("%Y-%m-%dT%H:%M:%SZ")


def to_decimal(number):
    return None if number is None else Decimal(str(number))


def reading(start, kwh=1, seq=1, length=1800, **other):
    return {
        "ingest_seq": seq,
        "account_id": 1,
        "fuel": "electricity",
        "meter_point": "007",
        "meter": "M1",
        "interval_start": start,
        "interval_end": start + length,
        "consumption": to_decimal(kwh),
        "received_at": FETCHED_AT,
    } | other


def sample(sample_id, instant, kwh=1, **other):
    supply = {"account_id": 1, "fuel": "electricity", "meter_point": "007"}
    timestamps = {"sampled_at": epoch_to_datetime(instant), "received_at": FETCHED_AT}
    return (
        {"sample_id": sample_id, "kwh": to_decimal(kwh)} | supply | timestamps | other
    )


def make_agreement(
    tariff=FLAT_TARIFF, start=0, end=OPEN_END_EPOCH, threshold=10, account_id=1
):
    period = {"valid_from": start, "valid_to": end}
    return {
        "account_id": account_id,
        "tariff": tariff,
        "offpeak_threshold": to_decimal(threshold),
    } | period


def make_rate_override(pence, start, end, comment=None):
    """Build a rate override from a price in pence, excluding 5% VAT."""
    values = {
        "value_exc_vat": to_decimal(pence),
        "value_inc_vat": round(to_decimal(pence) * Decimal("1.05"), 4),
    }
    return {"valid_from": start, "valid_to": end, "comment": comment} | values


def rate(
    pence,
    tariff=FLAT_TARIFF,
    start=0,
    end=OPEN_END_EPOCH,
    rate_type="standard",
    comment=None,
):
    return make_rate_override(pence, start, end, comment) | {
        "tariff": tariff,
        "rate_type": rate_type,
    }


def document(doc_id, body, **request):
    """Build a raw API response record. The body is serialised as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {"doc_id": doc_id, "fetched_at": FETCHED_AT, "body": text} | request


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(INPUT_SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), INPUT_SCHEMAS.get(schema, schema)
    )


def write_parquet(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_tables(data_dir, **tables):
    """Write every input table as Parquet and return the directory. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_parquet(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_json(path, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(json.dumps(row, default=datetime.isoformat) + "\n" for row in rows)
    )


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_price_book(spark, agreements, rates, overrides=(), **options):
    tables = {"agreements": agreements, "unit_rates": rates, "reduced_rates": overrides}
    return PriceBook(
        *(make_df(spark, name, rows) for name, rows in tables.items()), **options
    )


def collect_sorted(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def query(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame and query have the same schema and rows, including duplicates. Return the row count."""
    connection = connect_duckdb(data_dir)
    connection.register("actual", df.toArrow())
    connection.execute(f"CREATE TABLE expected AS {sql}")
    actual, expected = (
        connection.execute(f"DESCRIBE {name}").fetchall()
        for name in ("actual", "expected")
    )
    assert [column[:2] for column in actual] == [column[:2] for column in expected], (
        actual,
        expected,
    )
    extra = connection.execute(
        "FROM actual EXCEPT ALL FROM expected ORDER BY ALL"
    ).fetchall()
    missing = connection.execute(
        "FROM expected EXCEPT ALL FROM actual ORDER BY ALL"
    ).fetchall()
    assert (
        not extra and not missing
    ), f"{len(extra)} extra, like {extra[:2]}; {len(missing)} missing: {missing[:2]}"
    return connection.execute("SELECT count(*) FROM expected").fetchall()[0][0]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def without_broadcasts(spark, beyond_bytes=0):
    """Create a session that treats tables over ``beyond_bytes`` as too large to broadcast."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, str(beyond_bytes))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@contextmanager
def capture_job_ids(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


@contextmanager
def capture_shuffle_row_counts(spark):
    """Yield a list that is populated on exit with the shuffle write row count of each stage run inside the block."""
    sc, counts = spark.sparkContext, []
    with capture_job_ids(spark) as job_ids:
        yield counts
    stages = {
        stage
        for job_id in job_ids
        for stage in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    tracked_stages = (
        stage for stage in stages if sc.statusTracker().getStageInfo(stage)
    )
    counts += (
        sc._jsc.sc().statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in tracked_stages
    )


@contextmanager
def capture_checkpointed_columns(spark):
    """Yield a set that records the columns checkpointed, and therefore stored in row format, inside the block."""
    df_class, columns = type(spark.range(0)), set()
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        columns.update(df.columns)
        return original_checkpoint(df)

    with mock.patch.object(df_class, "checkpoint", checkpoint_spy):
        yield columns


@contextmanager
def capture_partitions_read(layout):
    """Yield a set that records which of the table's existing partitions are requested inside the block."""
    original_read, partitions_read = Table.read, set()

    def read_spy(table, partitions=None, snapshot=None):
        if table.layout == layout:
            stored = (snapshot or table.snapshot()).folders
            partitions_read.update(
                partition
                for partition in stored
                if partitions is None or partition in partitions
            )
        return original_read(table, partitions, snapshot)

    with mock.patch.object(Table, "read", read_spy):
        yield partitions_read


def run_with_crash_at_each_commit(job):
    """Retry a job until it completes, allowing one table commit per attempt. Return its result and the crash count."""
    original_publish = FileSystemClient.publish_text
    for crash_count in range(40):
        attempts = itertools.count()

        def publish_or_crash(fs, name, text, attempts=attempts):
            # Ignore ledger writes: they only avoid repeated work, and the job behaves the same without them.
            if "/ledgers/" not in fs.location(name) and next(attempts):
                raise InterruptedError("stopped on purpose")
            original_publish(fs, name, text)

        with mock.patch.object(
            FileSystemClient, "publish_text", publish_or_crash
        ), suppress(InterruptedError):
            return job(), crash_count
    pytest.fail("The job makes no progress")


@contextmanager
def crash_after_commits(commits):
    """Allow the given number of commits, inject a crash just before the next one, and assert that the job fails."""
    original_publish = FileSystemClient.publish_text
    attempts = itertools.count()

    def publish_or_crash(fs, name, text):
        if next(attempts) >= commits:
            raise InterruptedError("stopped on purpose")
        original_publish(fs, name, text)

    with mock.patch.object(
        FileSystemClient, "publish_text", publish_or_crash
    ), pytest.raises(Exception, match="on purpose"):
        yield
