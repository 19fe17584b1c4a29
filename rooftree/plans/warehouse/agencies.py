"""Lookups on the agency dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_agency_lookup(agencies: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` deduplicated to one row per `id_agency_tm`, so that joins on that key never fan out."""
    return agencies.groupBy("id_agency_tm").agg(
        *(F.max_by(name, "id_agency").alias(name) for name in columns)
    )
