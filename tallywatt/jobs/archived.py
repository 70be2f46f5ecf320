"""Store delivered readings in a bucketed archive, and price and bill them without shuffling the readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywatt.functions.clock import BILLING_ZONE
from tallywatt.jobs.arrivals import IMPORTED_FILES, IMPORTED_FOLDERS, Arrivals
from tallywatt.operators.billing import bill_lines, roll_up
from tallywatt.operators.pricing import PriceBook
from tallywatt.operators.readings import get_latest_settled
from tallywatt.sources.archive import BUCKET_KEY, DeliveryArchive
from tallywatt.sources.folder import DataDirectory
from tallywatt.sources.store import TableStore


def archive_new_files(
    archive: DeliveryArchive, landing_dir: DataDirectory, num_buckets: int | None = None
) -> None:
    """Append the ``meter_readings`` files that have not been archived yet."""
    arrivals = Arrivals(
        TableStore(archive.spark, archive.path), landing_dir, ["meter_readings"]
    )
    for source in arrivals.sources:
        archive.add(arrivals.read(source), num_buckets)
    arrivals.mark_imported()


def repack_archive(
    source: DeliveryArchive, target: DeliveryArchive, num_buckets: int | None = None
) -> None:
    """Copy an archive to a new one, recomputing salts for the current account sizes. The source is not modified.

    Every version of a reading is kept, but exact duplicates are dropped. The import logs are written last,
    so the target resumes ingestion where the source left off, and an interrupted copy can simply be rerun.
    """
    if target.address() == source.address():
        raise ValueError("An archive is repacked into another folder")
    source_store = TableStore(source.spark, source.path)
    target_store = TableStore(target.spark, target.path)
    # Snapshot the import logs before the data, so they never list a file that is missing from the copy.
    import_logs = {
        spec: source_store[spec].read()
        for spec in (IMPORTED_FILES, IMPORTED_FOLDERS)
        if source_store[spec].exists()
    }
    target.lay_out_for(source.read(), num_buckets)
    target.add(source.read().distinct())
    for spec, log_df in import_logs.items():
        target_store[spec].upsert(log_df)


def price_archived_usage(
    archive: DeliveryArchive,
    price_book: PriceBook,
    with_meter: bool = False,
    during: Sequence[int] | None = None,
) -> DataFrame:
    """Price the latest version of each settled reading.

    If the agreements are too large to broadcast, they are shuffled to match the archive's bucketing.
    """
    readings_df = get_latest_settled(archive.read(during), with_meter, within=["salt"])
    return price_book.salted_by(archive.salting()).price_settled(readings_df)


def compute_archived_bills(
    archive: DeliveryArchive,
    price_book: PriceBook,
    grain: str,
    zone: str = BILLING_ZONE,
    during: Sequence[int] | None = None,
) -> DataFrame:
    """Compute electricity bills at the given grain. Lines are pre-aggregated per bucket, so only totals are shuffled."""
    _, *extra_bucket_cols = BUCKET_KEY
    lines_df = bill_lines(
        price_archived_usage(archive, price_book, during=during),
        zone,
        keep=extra_bucket_cols,
    )
    return roll_up(lines_df, grain, zone, within=extra_bucket_cols)
