"""The zone that a misspelled name most likely means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.session import bounded_broadcast

#: Letters that may be missing, extra or wrong in a name.
MAX_ERRORS = 2


def plain_name(name: str) -> Column:
    return F.lower(F.trim(F.col(name)))


def shortened(name: Column, errors: int = MAX_ERRORS) -> Column:
    """All that is left of ``name`` without up to ``errors`` of its letters, each once.

    Two names within that edit distance always have one of these in common.
    """
    found = F.array(name)
    for _ in range(errors):
        less = F.transform(
            found,
            lambda text: F.transform(
                F.filter(F.sequence(F.lit(0), F.char_length(text)), lambda i: i > 0),
                lambda i: F.concat(F.substring(text, 1, i - 1), F.substring(text, i + 1, F.char_length(text))),
            ),
        )
        found = F.array_union(found, F.flatten(less))
    return found


def nearest_zones(typed: DataFrame, zone_names: DataFrame) -> DataFrame:
    """``filter_id, typed_name, zone, distance`` of every distinct ``typed(filter_id, typed_name)``.

    ``zone`` is the name in ``zone_names(zone)`` with the smallest edit distance,
    whatever its case and outer blanks, or NULL if none lies within
    :data:`MAX_ERRORS`. Among equally near names the first in code point order
    wins. NULL names are left out.

    Names meet through their shortened forms, so no name is compared with all
    zones, and each distinct spelling is looked up once.
    """
    typed = typed.where("typed_name IS NOT NULL").distinct().withColumn("plain", plain_name("typed_name"))
    zones = zone_names.select("zone").where("zone IS NOT NULL").distinct().withColumn("zone_plain", plain_name("zone"))
    forms = zones.select("zone", "zone_plain", F.explode(shortened(F.col("zone_plain"))).alias("form"))
    asked = typed.select("plain").distinct().select("plain", F.explode(shortened(F.col("plain"))).alias("form"))
    near = asked.join(bounded_broadcast(forms), "form").select("plain", "zone", "zone_plain").distinct()
    near = near.withColumn("distance", F.levenshtein("plain", "zone_plain")).where(F.col("distance") <= MAX_ERRORS)
    best = near.groupBy("plain").agg(F.min(F.struct("distance", "zone")).alias("best"))
    return typed.join(best, "plain", "left").select("filter_id", "typed_name", "best.zone", "best.distance")
