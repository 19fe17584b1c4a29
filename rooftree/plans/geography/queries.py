"""Geography query entry points that run against a data directory."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.operators.keys import max_key
from rooftree.plans.exports.database_sync import (
    TRIAL_SETTINGS_PREFIX,
    get_scratch_database,
)
from rooftree.plans.geography.network import SuburbGraph, check_edge_quality
from rooftree.sources.data_folder import read_table, read_tables, create_scratch_store

# Map each source ID column to its surrogate key column.
_BRIDGE_IDS = {
    "id_region_tm": "id_region",
    "id_district_tm": "id_district",
    "id_suburb_tm": "id_suburb",
}
_EDGE_IDS = {"id_suburb_tm": "id_suburb", "id_adjacent_tm": "id_suburb_adjacent"}
