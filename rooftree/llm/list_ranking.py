"""Distributed list ranking: prefix sums over a linked list whose items are spread across partitions.

Each round groups neighbouring items into blocks and contracts every contiguous run within a block to a single item.
The contracted list is ranked recursively, then each item adds its run's prefix sums to its local sums within the run.

The first round partitions by the caller's locality hint. Later rounds partition each item by whichever of its two
links has the lower hash. On average a third of the links are chosen by both endpoints, so the list shrinks by a third
per round regardless of its layout, and the total cost is three times that of the first round.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.tasks import Columns, map_batches
from rooftree.runtime import written

BLOCK_ITEMS = 1 << 15


def rank_list(
    items: DataFrame,
    weights: Sequence[str],
    near: Sequence[str],
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Add `<weight>_before`, the exclusive prefix sum in list order, for each integer column in `weights`.

    `item` is a unique binary key. `next` is the following `item`, or null at the tail. `near` is a locality hint: the
    better sorting by these columns keeps neighbours together, the fewer rounds are needed. It does not affect the sums.
    """
    if block_items < 2:
        raise ValueError("A block must hold at least two items")
    return _rank_recursively(
        items.repartitionByRange(*near).sortWithinPartitions(*near),
        weights,
        block_items,
        1,
    )


def _rank_recursively(
    partitioned_items: DataFrame,
    weights: Sequence[str],
    block_items: int,
    round_number: int,
) -> DataFrame:
    prefix_cols = [f"{weight}_before" for weight in weights]
    total_cols = [f"{weight}_total" for weight in weights]
    fields = [
        *partitioned_items.dtypes,
        ("run", "binary"),
        ("run_next", "binary"),
        *((name, "long") for name in prefix_cols + total_cols),
    ]
    schema = ", ".join(map(" ".join, fields))
    contracted = written(
        map_batches(
            partitioned_items, partial(_contract_blocks, weights, block_items), schema
        )
    )

    runs = (
        contracted.where("item = run")
        .select("item", "run_next", *total_cols)
        .toDF("item", "next", *weights)
    )
    run_count, link_count = runs.agg(F.count("*"), F.count("next")).first()
    if link_count:
        partition_key = F.least(
            *(
                F.xxhash64(F.lit(round_number), endpoint)
                for endpoint in ("item", "next")
            )
        )
        n_partitions = -(-run_count // block_items)
        partitioned_runs = (
            runs.repartition(n_partitions, partition_key).sortWithinPartitions(
                partition_key
            )
            if n_partitions > 1
            else runs.repartition(1)
        )
        run_sums = _rank_recursively(
            partitioned_runs, weights, block_items, round_number + 1
        )
        run_sums = written(
            run_sums.select(
                F.col("item").alias("run"), F.struct(*prefix_cols).alias("outer")
            )
        )
        contracted = contracted.join(run_sums, "run").withColumns(
            {name: F.col(name) + run_sums.outer[name] for name in prefix_cols}
        )
    return contracted.select(*partitioned_items.columns, *prefix_cols)


def _contract_blocks(
    weights: Sequence[str], size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > size:
            yield _contract_block(weights, buffer[:size])
            buffer = buffer[size:]
    if buffer is not None:
        yield _contract_block(weights, buffer)


def _contract_block(weights: Sequence[str], block: pa.RecordBatch) -> Columns:
    """Compute each item's `run` and within-run prefix sums by pointer jumping. Run heads also get the run totals."""
    indices = np.arange(len(block))
    predecessors = (
        pc.index_in(block["item"], value_set=block["next"]).fill_null(-1).to_numpy()
    )
    has_predecessor = predecessors >= 0
    heads = np.where(has_predecessor, predecessors, indices)
    values = np.stack([block[weight].to_numpy() for weight in weights]).astype(np.int64)
    prefix_sums = values[:, heads] * has_predecessor
    while has_predecessor[heads].any():
        prefix_sums = prefix_sums + prefix_sums[:, heads]
        heads = heads[heads]

    tails = np.setdiff1d(indices, predecessors)
    tail_by_head = indices.copy()
    tail_by_head[heads[tails]] = tails
    columns = dict(zip(block.schema.names, block.columns))
    columns |= {
        "run": block["item"].take(heads),
        "run_next": block["next"].take(pa.array(tail_by_head, mask=has_predecessor)),
    }
    for weight, item_values, prefix_sum in zip(weights, values, prefix_sums):
        columns |= {
            f"{weight}_before": prefix_sum,
            f"{weight}_total": pa.array(
                (prefix_sum + item_values)[tail_by_head], mask=has_predecessor
            ),
        }
    return columns
