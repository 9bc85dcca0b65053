"""Raw sales ingestion, enforcing primary key, not-null and maximum length constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmill.functions.dates import is_between_dates
from rxmill.operators.constraints import exceeds_max_length, has_missing_required
from rxmill.operators.firsts import ascending_nulls_last, flag_first
from rxmill.sources.landing import LandingZone
from rxmill.sources.tables import RAW_SALES


def _content_hash() -> Column:
    """Return an aggregate expression that hashes a batch's contents, independent of row order."""
    null_flags = (F.col(name).isNull() for name in RAW_SALES.columns)
    digest = F.sum(F.xxhash64(*RAW_SALES.columns, *null_flags).cast("decimal(28,0)"))
    return F.md5(F.concat_ws(":", F.count("*"), digest))


def validate_sales(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each batch row, or null if the row is valid.

    Keys from ``existing`` are unioned with the batch and take precedence, so one shuffle finds
    duplicates both within the batch and against earlier loads.
    """
    key = RAW_SALES.key
    is_incomplete = has_missing_required(RAW_SALES)
    is_too_long = exceeds_max_length(RAW_SALES)
    violation = F.when(is_incomplete, "NULL_KEY").when(is_too_long, "TOO_LONG")
    combined = batch.withColumns(
        {"fault": violation, "is_new": F.lit(True)}
    ).unionByName(
        existing.select(*key, F.lit(False).alias("is_new")), allowMissingColumns=True
    )
    sort_order = ascending_nulls_last("is_new", *RAW_SALES.columns_except(*key))
    reason = F.coalesce("fault", F.when(~F.col("is_first"), "DUPLICATE_KEY"))
    return (
        flag_first(combined, [*key, "fault"], sort_order, "is_first")
        .where("is_new")
        .select(*batch.columns, reason.alias("reason"))
    )


def load_sales(zone: LandingZone, batch: DataFrame) -> None:
    """Append a batch's valid rows and quarantine the rest; missing measure columns default to 0.

    Loads are identified by content hash, so reloading the same rows is idempotent.
    """
    batch = RAW_SALES.conform(batch)
    txn_date = F.col("txn_date")
    load_name, min_date, max_date = batch.agg(
        _content_hash(), F.min(txn_date), F.max(txn_date)
    ).first()
    in_date_range = is_between_dates(txn_date, min_date, max_date)
    existing = zone.landed().where((F.col("load_name") != load_name) & in_date_range)
    zone.store(
        validate_sales(batch, existing).withColumn("load_name", F.lit(load_name))
    )


def read_dispositions(zone: LandingZone) -> DataFrame:
    """Return every stored row with its ``disposition``: ``LOADED`` or the quarantine reason."""
    landed = zone.landed().select(
        *RAW_SALES.columns, F.lit("LOADED").alias("disposition")
    )
    return landed.union(zone.quarantine().select(*RAW_SALES.columns, "reason"))
