"""Refunds matched with the charges they reverse.

Cleaning drops a refund, a trip record with a negative total, but keeps the
charge that it pays back. Here each refund cancels at most one equal charge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import trip_date
from tripmart.operators.staging import valid_trip

#: What a refund has in common with its charge, besides the amount.
SAME_TRIP = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID")


def matched_charges(raw: DataFrame) -> DataFrame:
    """Per trip and amount: ``charges``, their ``revenue``, and how many of them refunds ``cancelled``.

    Charges are valid trips; refunds have a negative total. Both count under the
    same trip (NULL equals NULL) and amount in cents, so as many charges are
    cancelled as there are refunds, but never more than there are. Equal records
    are counted inside each task before the one shuffle.
    """
    total = F.col("total_amount")
    charge = F.coalesce(
        valid_trip(F.col("trip_distance"), total, F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")), F.lit(False)
    )
    refund = total < 0
    cents = F.round(F.abs(total) * 100).cast("long").alias("cents")
    sums = (
        raw.where(charge | refund)
        .groupBy(*SAME_TRIP, cents)
        .agg(
            F.count_if(charge).alias("charges"),
            F.count_if(refund).alias("refunds"),
            F.sum(F.when(charge, total)).alias("revenue"),
        )
    )
    return sums.where("charges > 0").withColumn("cancelled", F.least("charges", "refunds")).drop("refunds")


def daily_net_revenue(raw: DataFrame) -> DataFrame:
    """Per pickup date: charges, those paid back, and revenue with and without the latter.

    Gives ``trip_date, charges, cancelled_charges, gross_revenue, net_revenue``.
    A refund without a charge changes nothing.
    """
    left = F.col("revenue") * (F.col("charges") - F.col("cancelled")) / F.col("charges")
    return matched_charges(raw).groupBy(trip_date("tpep_pickup_datetime").alias("trip_date")).agg(
        F.sum("charges").alias("charges"),
        F.sum("cancelled").alias("cancelled_charges"),
        F.sum("revenue").alias("gross_revenue"),
        F.sum(left).alias("net_revenue"),
    )
