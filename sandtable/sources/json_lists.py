"""Read the array elements of a large JSON file in parallel.

Brackets are structural only outside strings, and elements start at a fixed nesting depth. The first
pass summarizes each block of the file for both possible start states: inside or outside a string. A
prefix scan over the summaries resolves each block's actual state, and a second pass extracts the
elements.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sandtable.operators.ordered import RunningLast, add_running_aggregates
from sandtable.sources.scratch import materialize
from sandtable.sources.trees import FileTree, connect_filesystem

BLOCK_BYTES = 4 << 20

_LOOKAROUND_BYTES = 1 << 12
_MEMBER_NAME_PATTERN = re.compile(rb'"(\w+)"\s*:\s*\Z')
_DEPTH_DELTA = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)


def read_array_elements(
    tree: FileTree, files: DataFrame, list_depth: Column
) -> DataFrame:
    """Return one row per object in the JSON arrays: ``key``, ``list_name``, ``start``, ``text``.

    With a ``list_depth`` of 1, the file is a top-level array and ``list_name`` is empty. With 2, it
    is an object whose members are arrays. Files with unbalanced brackets or quotes produce no rows.
    """
    block_offsets = F.sequence(
        F.lit(0).cast("bigint"), F.col("size_bytes") - 1, F.lit(BLOCK_BYTES)
    )
    blocks_df = files.where("size_bytes > 0").select(
        "key", list_depth.alias("list_depth"), F.explode(block_offsets).alias("block")
    )
    blocks_df = blocks_df.withColumn("size", F.lit(BLOCK_BYTES))
    num_blocks = blocks_df.count()
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(min(num_blocks, num_cores), num_blocks // 16, 1)
    stats_ddl = "quotes bigint, rise_from_outside bigint, rise_from_inside bigint"
    stats_df = _map_blocks(
        tree,
        blocks_df,
        num_partitions,
        _summarize_block,
        f"{blocks_df.schema.toDDL()}, {stats_ddl}",
    )

    file_window = Window.partitionBy("key")
    running_window = file_window.orderBy("block")
    quotes_before = F.sum("quotes").over(running_window) - F.col("quotes")
    stats_df = stats_df.withColumn("in_string", quotes_before % 2 == 1)
    depth_delta = F.expr("if(in_string, rise_from_inside, rise_from_outside)")
    is_balanced = (F.sum(depth_delta).over(file_window) == 0) & (
        F.sum("quotes").over(file_window) % 2 == 0
    )
    states_df = stats_df.withColumns(
        {
            "depth": F.sum(depth_delta).over(running_window) - depth_delta,
            "closes": is_balanced,
        }
    )

    schema = "key string, block bigint, start bigint, opens string, text binary"
    parsed_df = materialize(
        _map_blocks(
            tree, states_df.where("closes"), num_partitions, _parse_block, schema
        )
    )
    named_df = add_running_aggregates(
        parsed_df, ["key"], "block", ["start"], list_name=RunningLast("opens")
    )
    return named_df.dropna(subset="text").selectExpr(
        "key", "list_name", "start", "string(text) text"
    )


def _map_blocks(
    tree: FileTree,
    blocks_df: DataFrame,
    num_partitions: int,
    read_block: Callable,
    schema: str,
) -> DataFrame:
    uri = tree.uri
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = connect_filesystem(uri)
        for block in (block for batch in batches for block in batch.to_pylist()):
            with filesystem.open_input_file(f"{base_path}/{block['key']}") as file:
                yield pa.RecordBatch.from_pylist(
                    [*read_block(file, block)], arrow_schema
                )

    return blocks_df.repartition(num_partitions).mapInArrow(read_partition, schema)


def _scan_bytes(
    file: pa.NativeFile, start: int, size: int
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Read a byte range and return its data, running quote parity and per-byte depth deltas."""
    lookbehind = 0
    while lookbehind < start and file.read_at(1, start - lookbehind - 1) == b"\\":
        lookbehind += 1
    data = file.read_at(size + lookbehind, start - lookbehind)
    masked = np.frombuffer(re.sub(rb"(?s)\\.", b"__", data), np.uint8)[lookbehind:]
    return (
        data[lookbehind:],
        np.logical_xor.accumulate(masked == ord('"')),
        _DEPTH_DELTA[masked],
    )


def _summarize_block(file: pa.NativeFile, block: dict) -> Iterator[dict]:
    _, quote_parity, deltas = _scan_bytes(file, block["block"], block["size"])
    net_deltas = {
        "rise_from_outside": deltas[~quote_parity].sum(),
        "rise_from_inside": deltas[quote_parity].sum(),
    }
    yield block | net_deltas | {"quotes": int(quote_parity[-1])}


def _parse_block(file: pa.NativeFile, block: dict) -> Iterator[dict]:
    """Yield the array openings and elements that start in a block, reading past its end if needed."""
    offset = block["block"]
    size = block["size"]
    list_depth = block["list_depth"]
    lookahead = _LOOKAROUND_BYTES
    while True:
        data, quote_parity, deltas = _scan_bytes(file, offset, size + lookahead)
        positions = np.flatnonzero(deltas * (quote_parity == block["in_string"]))
        is_opening = deltas[positions] > 0
        depth = block["depth"] + np.cumsum(deltas[positions])
        if (
            len(data) < size + lookahead
            or (depth[positions >= size] <= list_depth).any()
        ):
            break
        lookahead *= 4
    for start in positions[
        is_opening & (depth == list_depth) & (positions < size)
    ].tolist():
        lookbehind = min(offset + start, _LOOKAROUND_BYTES)
        name_match = _MEMBER_NAME_PATTERN.search(
            file.read_at(lookbehind, offset + start - lookbehind)
        )
        list_name = (
            (name_match[1].decode() if name_match else "")
            if data[start] == ord("[")
            else "no list"
        )
        yield block | {"start": offset + start, "opens": list_name}
    starts = positions[is_opening & (depth == list_depth + 1) & (positions < size)]
    ends = positions[~is_opening & (depth == list_depth)]
    for start, end in zip(
        starts.tolist(), ends[np.searchsorted(ends, starts)].tolist()
    ):
        if data[start] == ord("{"):
            yield block | {"start": offset + start, "text": data[start : end + 1]}
