"""Expose the binary decoders as Spark SQL table functions.

After ``register``, each function decodes any binary column as a recording, in two forms::

    SELECT o.object_key, s.* FROM objects o, LATERAL dis_states(o.content) s
    SELECT * FROM dis_states_of(TABLE(SELECT object_key, content FROM objects))

The first keeps all columns of the outer row and buffers one recording's rows at a time. The second
streams its output, with the table's first column cast to a string in ``source``. Both decode whole
Arrow batches, and neither shuffles. Null is treated as an empty recording.

Spark runs even a ``LEFT JOIN LATERAL`` with such a function as an inner join. To keep input rows
that produce no output, use ``LATERAL VIEW OUTER inline(dis_states_array(content)) s``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sandtable.functions import dis_layouts as layouts
from sandtable.functions.dis_text import ID_BITS, TYPE_BITS
from sandtable.operators.wire import dis, protobuf
from sandtable.operators.wire.blobs import BlobBuffer, Columns, Decoder, decode_batch

DIS_FUNCTIONS = {
    "dis_states": layouts.ENTITY_STATE,
    "dis_entity_updates": layouts.ENTITY_UPDATE,
    "dis_fires": layouts.FIRE,
    "dis_detonations": layouts.DETONATION,
    "dis_collisions": layouts.COLLISION,
    "dis_transmitters": layouts.TRANSMITTER,
}
PROTOBUF_FUNCTION = "protobuf_messages"


def register(
    spark: SparkSession, max_body_bytes: int | None = protobuf.MAX_BODY_BYTES
) -> None:
    """Register the ``DIS_FUNCTIONS`` (one row per complete frame of their type) and the
    ``PROTOBUF_FUNCTION`` (one row per valid message body). Decoding of a file stops at the first
    body larger than ``max_body_bytes``."""
    for name, pdu_type in DIS_FUNCTIONS.items():
        layout = layouts.HEADER | layouts.BODY_LAYOUTS[pdu_type].layout
        fields = ["pdu_timestamp", *layouts.BODY_LAYOUTS[pdu_type].layout]
        kinds = {field: layout[field][1] for field in fields}
        types = {
            f: "string" if kind in _TEXT_FORMATTERS else kind.spark_type
            for f, kind in kinds.items()
        }
        _register_table_function(
            spark,
            name,
            types,
            partial(_decode_formatted_frames, pdu_type=pdu_type, kinds=kinds),
        )
    protobuf_decoder = partial(
        protobuf.read_fields, fields=list(protobuf.FIELDS), longest=max_body_bytes
    )
    _register_table_function(
        spark, PROTOBUF_FUNCTION, protobuf.FIELDS, protobuf_decoder
    )


def _register_table_function(
    spark: SparkSession, name: str, types: dict[str, str], decoder: Decoder
) -> None:
    columns_ddl = ", ".join(
        [
            "byte_offset bigint",
            *(f"`{field}` {spark_type}" for field, spark_type in types.items()),
        ]
    )
    schema = to_arrow_schema(StructType.fromDDL(columns_ddl))

    class DecodeTableUDTF:
        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            files = pa.record_batch(
                [batch[0].cast(pa.string()), batch[1]], ["source", "content"]
            )
            return decode_batch(files, ["source"], schema, decoder)

    def decode_to_arrays(contents: pa.Array) -> pa.Array:
        files = pa.record_batch({"row": np.arange(len(contents)), "content": contents})
        batches = decode_batch(files, ["row"], schema, decoder)
        decoded = pa.Table.from_batches(
            batches, schema.insert(0, files.schema.field("row"))
        )
        list_offsets = np.searchsorted(
            decoded["row"].to_numpy(), np.arange(len(contents) + 1)
        )
        values = [column.combine_chunks() for column in decoded.columns[1:]]
        structs = pa.StructArray.from_arrays(values, schema.names)
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), structs)

    table_udtf = F.arrow_udtf(
        DecodeTableUDTF, returnType=f"source string, {columns_ddl}"
    )
    spark.udtf.register(f"{name}_of", table_udtf.asDeterministic())
    # Spark rejects an Arrow UDTF after LATERAL, but accepts a table function defined in SQL.
    spark.udf.register(
        f"{name}_array", F.arrow_udf(decode_to_arrays, f"array<struct<{columns_ddl}>>")
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(recording BINARY) RETURNS TABLE ({columns_ddl})"
        f" RETURN SELECT inline({name}_array(recording))"
    )


def _format_packed_fields(widths: tuple[int, ...], packed: pa.Array) -> pa.Array:
    shifts = sum(widths) - np.cumsum(widths)
    parts = [
        packed.to_numpy() >> shift & (1 << width) - 1
        for width, shift in zip(widths, shifts)
    ]
    return pc.binary_join_element_wise(
        *(pa.array(part).cast(pa.string()) for part in parts), ":"
    )


def _format_markings(markings: pa.Array) -> pa.Array:
    texts = [
        marking.replace(b"\0", b"").decode("latin-1")
        for marking in markings.to_pylist()
    ]
    return pa.array(texts, pa.string())


_TEXT_FORMATTERS = {
    layouts.ID: partial(_format_packed_fields, ID_BITS),
    layouts.TYPE: partial(_format_packed_fields, TYPE_BITS),
    layouts.MARKING: _format_markings,
}


def _decode_formatted_frames(
    blobs: BlobBuffer, pdu_type: int, kinds: dict[str, layouts.FieldType]
) -> tuple[np.ndarray, Columns]:
    """Decode frames of one PDU type, formatting each distinct ID, type and marking only once."""
    row_indices, columns = dis.read_fields(blobs, [pdu_type], list(kinds))
    for field, kind in kinds.items():
        if kind in _TEXT_FORMATTERS:
            encoded = columns[field].dictionary_encode()
            columns |= {
                field: _TEXT_FORMATTERS[kind](encoded.dictionary).take(encoded.indices)
            }
    return row_indices, columns
