"""Encode and decode raw Avro datums for flat schemas of ints, longs and doubles, optionally in null-first unions.

Spark has no function for the bytes of a double, so the encoder and decoder are vectorized Arrow UDFs. They are
closures so that they are pickled by value and executors do not need to import this package.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, struct

_SQL_TYPES = {"int": "INT", "long": "BIGINT", "double": "DOUBLE"}


def get_record_fields(schema: Mapping) -> list[tuple[str, str, bool]]:
    """Return the name, SQL type and nullability of each field."""
    fields = []
    for field in schema["fields"]:
        avro_types = (
            field["type"] if isinstance(field["type"], list) else [field["type"]]
        )
        if (
            avro_types[:-1] not in ([], ["null"])
            or str(avro_types[-1]) not in _SQL_TYPES
        ):
            raise ValueError(
                f"field {field['name']} has the unsupported type {field['type']}"
            )
        fields.append((field["name"], _SQL_TYPES[avro_types[-1]], len(avro_types) == 2))
    return fields


def encode_record(schema: Mapping) -> Column:
    """Encode the columns named in ``schema`` as a minimal-length datum. Null in a required field is encoded as 0."""
    fields = get_record_fields(schema)

    def encode(records: pa.Array) -> pa.Array:
        # Allocate the maximum encoded width for each value, with a mask that selects the bytes it uses.
        byte_blocks, byte_masks = [], []
        for name, sql_type, is_nullable in fields:
            values = records.field(name).fill_null(0).to_numpy()
            is_present = records.field(name).is_valid().to_numpy(zero_copy_only=False)[
                :, None
            ] | (not is_nullable)
            if is_nullable:
                byte_blocks.append(2 * is_present)
                byte_masks.append(np.ones_like(is_present))
            if sql_type == "DOUBLE":
                byte_blocks.append(values.astype("<f8").view(np.uint8).reshape(-1, 8))
                byte_masks.append(is_present.repeat(8, axis=1))
            else:
                longs = values.astype(np.int64)
                shifted = ((longs << 1) ^ (longs >> 63)).view(np.uint64)[
                    :, None
                ] >> np.arange(0, 70, 7, dtype=np.uint64)
                byte_blocks.append(
                    np.where(shifted > 127, shifted & 127 | 128, shifted)
                )
                byte_masks.append(is_present & ((shifted > 0) | (np.arange(10) == 0)))
        mask = np.hstack(byte_masks)
        data = np.hstack(byte_blocks, dtype=np.uint8, casting="unsafe")[mask]
        offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()]).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(records), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        )

    return arrow_udf(encode, "BINARY")(
        struct(*(col(name).cast(sql_type).alias(name) for name, sql_type, _ in fields))
    )


def decode_record(schema: Mapping, datum: Column) -> Column:
    """Decode a datum written with ``schema`` into a struct. Returns null if the bytes do not match the schema."""
    fields = get_record_fields(schema)

    def decode(datums: pa.Array) -> pa.Array:
        payloads = datums.drop_null().cast(pa.large_binary())
        _, offsets_buffer, data_buffer = payloads.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[payloads.offset :][
            : len(payloads) + 1
        ]
        data = np.frombuffer(data_buffer or b"\0", np.uint8)
        positions, is_valid = offsets[:-1].copy(), np.ones(len(payloads), bool)

        def read_values(sql_type: str, is_present: np.ndarray) -> np.ndarray:
            lookahead = data.take(
                positions[:, None] + np.arange(8 if sql_type == "DOUBLE" else 10),
                mode="clip",
            )
            if sql_type == "DOUBLE":
                positions[is_present] += 8
                return lookahead.view("<f8")[:, 0]
            in_varint = np.arange(10) <= (lookahead < 128).argmax(axis=1)[:, None]
            zigzag = (
                (lookahead & 127) * in_varint << np.arange(0, 70, 7, dtype=np.uint64)
            ).sum(axis=1)
            fits_type = (lookahead < 128).any(axis=1) & ~(
                in_varint[:, 9] & (lookahead[:, 9] > 1)
            )
            if sql_type == "INT":
                fits_type &= ~in_varint[:, 5] & (zigzag < 2**32)
            is_valid[is_present & ~fits_type] = False
            positions[is_present] += in_varint.sum(axis=1)[is_present]
            return ((zigzag >> 1) ^ -(zigzag & 1)).astype(
                np.int32 if sql_type == "INT" else np.int64
            )

        columns = []
        for _, sql_type, is_nullable in fields:
            union_index = (
                read_values("INT", np.ones_like(is_valid))
                if is_nullable
                else np.ones(len(payloads), np.int32)
            )
            is_valid &= (union_index == 0) | (union_index == 1)
            columns.append(
                pa.array(read_values(sql_type, union_index == 1), mask=union_index != 1)
            )
        is_valid &= positions == offsets[1:]
        records = pa.StructArray.from_arrays(
            columns, [name for name, *_ in fields], mask=pa.array(~is_valid)
        )
        is_not_null = datums.is_valid().to_numpy(zero_copy_only=False)
        return records.take(pa.array(is_not_null.cumsum() - 1, mask=~is_not_null))

    return arrow_udf(
        decode,
        f"STRUCT<{', '.join(f'{name}: {sql_type}' for name, sql_type, _ in fields)}>",
    )(datum)
