"""Data-quality checks. Each returns the offending rows; a check passes when
there are none. :func:`run_checks` counts failures of the declared checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Staged trip columns that must never be NULL.
REQUIRED_TRIP_COLUMNS: tuple[str, ...] = (
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """``column, occurrences`` for each non-NULL value found more than once.

    Partial aggregation bounds the shuffle by distinct values per task, so a
    value repeated in a third of the rows is still one row per task.
    """
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_relationship(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` matches no ``pk`` of the parent."""
    keys = parent.select(F.col(pk).alias("parent_key")).distinct()
    return child.filter(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("parent_key"), "left_anti")


def relationship_failures(child: DataFrame, fk: str, parent: DataFrame, pk: str, rows: str | None = None) -> DataFrame:
    """``key, rows``: child keys (non-NULL) missing from the parent, with the
    number of child rows holding each. If the child is already counted, its
    column ``rows`` tells how many rows each of its rows stands for.

    The child is aggregated by key before the anti-join, so only one row per
    distinct key, never a hot key's rows, meets the parent keys.
    """
    per_key = (
        child.filter(F.col(fk).isNotNull())
        .groupBy(F.col(fk).alias("key"))
        .agg((F.sum(rows) if rows else F.count(F.lit(1))).alias("rows"))
    )
    keys = parent.select(F.col(pk).alias("parent_key")).distinct()
    return per_key.join(keys, F.col("key") == F.col("parent_key"), "left_anti")


def check_empty(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """An expect-empty check: every row is an error.

    Returns the rows themselves and a one-row verdict ``failures, passed``.
    """
    verdict = df.agg(F.count(F.lit(1)).alias("failures")).withColumn("passed", F.col("failures") == 0)
    return df, verdict


def missing_required_fields(staged: DataFrame, required: Sequence[str] = REQUIRED_TRIP_COLUMNS) -> DataFrame:
    """One row per staged trip and required column that is NULL in it.

    One pass: each trip yields the names of its NULL required columns,
    exploded into rows, so a trip missing two columns gives two rows.
    """
    failed = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
        lambda name: name.isNotNull(),
    )
    return staged.select(
        F.explode(failed).alias("failed_column"),
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "trip_distance",
        "total_amount",
    )


def duplicate_zone_ids(zones: DataFrame) -> DataFrame:
    """``location_id, occurrences`` of lookup ids listed two or more times."""
    ids = zones.select(F.col("LocationID").cast("int").alias("location_id"))
    return check_unique(ids, "location_id")


def orphan_dropoffs(fact: DataFrame) -> DataFrame:
    """``dropoff_location_id, failing_rows``: dropoff ids of the fact that the
    zone dimension (the pickup ids of the fact) lacks, with their fact rows.

    One scan and one aggregate, no join: every fact row contributes its
    pickup id and its dropoff id, and per id the aggregate counts dropoff
    rows and records whether any pickup used it.
    """
    uses = fact.select(
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("is_pickup"), F.col("pickup_location_id").alias("zone_id")),
                F.struct(F.lit(False).alias("is_pickup"), F.col("dropoff_location_id").alias("zone_id")),
            )
        ).alias("use")
    ).select("use.is_pickup", "use.zone_id")
    per_id = (
        uses.filter(F.col("zone_id").isNotNull())
        .groupBy("zone_id")
        .agg(F.count_if(~F.col("is_pickup")).alias("rows"), F.bool_or("is_pickup").alias("picked_up"))
    )
    return per_id.filter((F.col("rows") > 0) & ~F.col("picked_up")).select(
        F.col("zone_id").alias("dropoff_location_id"), F.col("rows").alias("failing_rows")
    )


def repeated_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows occurring two or more times, with ``copies``; NULLs compare equal.

    One scan and one shuffle. Copies collapse inside each task first, so a row
    repeated across a third of the table stays cheap.
    """
    return df.groupBy(*(columns or df.columns)).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def not_null_counts(model: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``model, column, check, failures`` of NULL checks on several columns of
    one table, counted in a single pass over it."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("failures")) for c in columns])
        ).alias("r")
    )
    return stacked.select(
        F.lit(model).alias("model"),
        F.col("r.column").alias("column"),
        F.lit("not_null").alias("check"),
        F.col("r.failures").cast("long").alias("failures"),
    )
