"""Deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.operators.reshape import explode_range
from rooftree.runtime import materialise, written

# Each bitmask record is three integers and flags the duplicates among 64 consecutive rows of a file.
MASKS_PER_BROADCAST = 1 << 19


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "rank_no",
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, ranked from 1. Null is treated as a regular key value.

    Spark applies the rank limit in every map task before the shuffle, so even a heavily skewed key
    shuffles only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(F.col(rank_column) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key as is, without filling its nulls from later rows."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Remove duplicates caused by at-least-once delivery. Rows with the same id are assumed to be identical."""
    return first_per_key(df, [id_column], [id_column])


def repartition_documents(documents: DataFrame) -> DataFrame:
    """Repartition documents across all cores before parsing.

    Spark sizes tasks by bytes, but documents compress well and are expensive to parse. Input with
    at least one file per core is returned unchanged.
    """
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    # Count in the JVM, since `inputFiles` would fetch millions of file names one by one.
    num_files = len(documents._jdf.inputFiles())
    return documents if num_files >= num_cores else documents.repartition(num_cores)


def deduplicate_documents(
    documents: DataFrame, id_column: str, masks_per_broadcast: int = MASKS_PER_BROADCAST
) -> DataFrame:
    """Deduplicate by id, then repartition. Use when the parsed rows would be too wide to deduplicate afterwards.

    Deduplication never shuffles the documents unless broadcast joins are disabled; see `flag_duplicates`.
    """
    if not _allows_broadcasts(documents):
        return repartition_documents(deduplicate_by_id(documents, id_column))
    flagged_df = flag_duplicates(
        documents, [id_column], [], "_is_surplus", masks_per_broadcast
    )
    return repartition_documents(
        flagged_df.where("not _is_surplus").drop("_is_surplus")
    )


def materialize_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compute `first_per_key` once for reuse. Parquet input is filtered on read; other input is written out."""
    if not (_has_row_index(df) and _allows_broadcasts(df)):
        return written(first_per_key(df, keys, order_by))
    return (
        flag_duplicates(df, keys, order_by, "_is_surplus")
        .where("not _is_surplus")
        .drop("_is_surplus")
    )


def flag_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    flag_column: str,
    masks_per_broadcast: int = MASKS_PER_BROADCAST,
) -> DataFrame:
    """Add `flag_column`, which is false for the first row per key by `order_by` and true for its duplicates.

    The first row is chosen using only these columns and file positions. Duplicates are recorded in bitmasks that are
    broadcast to the scan, so wide rows are neither sorted nor shuffled. If the masks exceed one broadcast, the files
    are scanned in batches with one broadcast each. Rows are shuffled only if broadcast joins are disabled.

    Rows without a unique file position, such as JSON lines or rows of a file that is listed twice, are first written
    to Parquet in the shared directory.
    """
    if not _has_row_index(df):
        df = written(df)

    row_index = F.col("_metadata.row_index")
    position_columns = {
        "_file": F.xxhash64("_metadata.file_path"),
        "_block": F.shiftright(row_index, 6),
        "_bit": (row_index % 64).cast("int"),
    }
    indexed_df = df.withColumns(position_columns)
    positions = indexed_df.select(*keys, *order_by, *position_columns)
    # Every row sets its bit, and the first row per key clears it again via XOR, leaving only the duplicates.
    first_rows = first_per_key(positions, keys, [*order_by, *position_columns])
    toggles = positions.withColumn("_sets", F.lit(True)).union(
        first_rows.withColumn("_sets", F.lit(False))
    )
    masks = toggles.groupBy("_file", "_block").agg(
        F.expr("bit_xor(shiftleft(1L, _bit)) as _surplus"),
        F.expr(
            "count_if(_sets) > bit_count(bit_or(shiftleft(1L, _bit))) as _shares_places"
        ),
    )
    masks = materialise(masks.where("_surplus != 0 or _shares_places"))
    mask_count, has_position_collisions = masks.agg(
        F.count("*"), F.bool_or("_shares_places")
    ).first()
    if has_position_collisions:
        return flag_duplicates(
            written(df), keys, order_by, flag_column, masks_per_broadcast
        )
    masks, num_batches = (
        masks.drop("_shares_places"),
        mask_count // masks_per_broadcast + 1,
    )

    def flag_batch(batch_index: int) -> DataFrame:
        in_batch = F.pmod("_file", F.lit(num_batches)) == batch_index
        batch_masks = (
            F.broadcast(masks.where(in_batch))
            if _allows_broadcasts(df)
            else masks.where(in_batch)
        )
        joined_df = indexed_df.where(in_batch).join(
            batch_masks, ["_file", "_block"], "left"
        )
        return joined_df.withColumn(
            flag_column, F.expr("bit_get(_surplus, _bit) <=> 1")
        ).drop(*position_columns, "_surplus")

    return reduce(DataFrame.union, map(flag_batch, range(num_batches)))


def _allows_broadcasts(df: DataFrame) -> bool:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
        >= 0
    )


def _has_row_index(df: DataFrame) -> bool:
    """Check the plan for `_metadata.row_index`. Selecting the column instead would log an error if it is missing."""
    metadata_columns = df._jdf.queryExecution().analyzed().metadataOutput()
    return (
        metadata_columns.size() == 1
        and "row_index" in metadata_columns.head().dataType().simpleString()
    )


def number_duplicates(df: DataFrame, index_column: str) -> DataFrame:
    """Number identical rows from 1 without shuffling them all into one task."""
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return explode_range(counts, F.col("_copies"), index_column).drop("_copies")
