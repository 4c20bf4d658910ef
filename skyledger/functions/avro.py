"""Encode and decode readings as raw Avro datums: nine consecutive zigzag varints with no header.

Spark's Avro module is not needed, and its decoder would accept payloads with trailing bytes.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    conv,
    lit,
    octet_length,
    shiftright,
    substring,
    when,
)

from skyledger.schemas import READING_FIELDS

_MAX_VARINT_BYTES = 5
_READING_STRUCT = "STRUCT<" + ", ".join(f"{name}: INT" for name in READING_FIELDS) + ">"


def zigzag_encode_sql(value: str) -> str:
    """Build SQL that zigzag-encodes the INT values 0, -1, 1, -2, ... as the BIGINT values 0, 1, 2, 3, ..."""
    return f"(BIGINT({value}) << 1) ^ (BIGINT({value}) >> 63)"


def varint_sql(zigzag: str) -> str:
    """Build SQL for the shortest varint of a zigzag value: 7-bit groups, lowest first, each with a continuation bit.

    All five bytes are packed into one BIGINT, the unused ones are shifted out, and the rest are converted to binary
    with hex and unhex. Minimal branching keeps the generated code small enough for the JVM to compile.
    """
    last_index = _MAX_VARINT_BYTES - 1
    groups = " | ".join(
        f"(({zigzag} >> {7 * i} & 127) << {8 * (last_index - i)})"
        for i in range(last_index + 1)
    )
    continuation_mask = int("80" * _MAX_VARINT_BYTES, 16)
    unused_bits = " ".join(
        f"WHEN {zigzag} < {128 ** (i + 1)} THEN {8 * (last_index - i)}"
        for i in range(last_index)
    )
    return f"unhex(hex(shiftright({groups} | {continuation_mask}, CASE {unused_bits} ELSE 0 END) ^ 128))"


def _build_decoder_udf(fields: Sequence[str], strict: bool):
    """Build a vectorized Arrow UDF that decodes a batch of payloads.

    Built-in functions can only access individual bytes through hex strings, which is eight times slower.
    The UDF is a closure so that it is pickled by value and executors do not need to import this package.
    """
    max_bytes = _MAX_VARINT_BYTES

    def decode(payloads: pa.Array) -> pa.Array:
        payloads = payloads.fill_null(b"").cast(pa.large_binary())
        _, offsets_buffer, data_buffer = payloads.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[payloads.offset :][
            : len(payloads) + 1
        ]
        data = np.frombuffer(data_buffer or b"", np.uint8)

        # A byte below 128 terminates a varint, so a valid payload has exactly one per field.
        terminators = np.flatnonzero(data < 128)
        first_terminator = np.searchsorted(terminators, offsets)
        row_indices = np.flatnonzero(np.diff(first_terminator) == len(fields))

        values = np.zeros((len(fields), len(payloads)), np.int32)
        start = offsets[row_indices]
        fits_int32 = np.ones(len(row_indices), bool)
        for field_index in range(len(fields)):
            length = (
                terminators[first_terminator[row_indices] + field_index] - start + 1
            )
            zigzag = np.zeros(len(row_indices), np.int64)
            for i in range(min(max_bytes, length.max(initial=0))):
                group = (data.take(start + i, mode="clip") & 127).astype(np.int64)
                zigzag |= np.where(i < length, group << (7 * i), 0)
            fits_int32 &= (length <= max_bytes) & (zigzag < 2**32)
            values[field_index, row_indices] = (zigzag >> 1) ^ -(zigzag & 1)
            start = start + length

        is_valid = np.zeros(len(payloads), bool)
        is_valid[row_indices] = fits_int32 & (start == offsets[row_indices + 1])
        if strict and not is_valid.all():
            payload = payloads[int(is_valid.argmin())].as_py()
            raise ValueError(
                f"not an encoded reading: {len(payload)} bytes, starting X'{payload[:48].hex()}'"
            )
        return pa.StructArray.from_arrays(
            list(values), list(fields), mask=pa.array(~is_valid)
        )

    return arrow_udf(decode, _READING_STRUCT)


def decode_reading(payload: Column | str, strict: bool = False) -> Column:
    """Decode a payload into a struct of nine fields. Malformed payloads return null, or raise if ``strict``."""
    return _build_decoder_udf(READING_FIELDS, strict)(payload)


def register_decoder(
    spark: SparkSession, name: str = "deserialize", strict: bool = False
) -> None:
    """Register :func:`decode_reading` as the SQL function ``name``."""
    spark.udf.register(name, _build_decoder_udf(READING_FIELDS, strict))


def is_valid_reading(payload: str) -> Column:
    """Check that a payload is exactly nine Avro ints, using only built-in functions. Returns false for null."""
    int_pattern = r"(?:[\x80-\xFF]{0,3}+[\x00-\x7F]|[\x80-\xFF]{4}[\x00-\x0F])"
    latin1_text = when(
        octet_length(payload) <= 5 * len(READING_FIELDS),
        F.decode(payload, "ISO-8859-1"),
    )
    return coalesce(
        latin1_text.rlike(rf"\A{int_pattern}{{{len(READING_FIELDS)}}}\z"), lit(False)
    )


def decode_last_field(payload: str) -> Column:
    """Decode the last int of a payload that passes :func:`is_valid_reading`, using only built-in functions."""
    tail = conv(F.hex(substring(payload, -5, 5)), 16, 10).cast("long")
    tail_bytes = [
        shiftright(tail, 8 * (4 - position)).bitwiseAND(0xFF) for position in range(5)
    ]
    zigzag = tail_bytes[4]
    # Scan backwards: consecutive bytes with the continuation bit set hold the lower bits of the same varint.
    in_varint = lit(True)
    for byte in reversed(tail_bytes[:4]):
        in_varint = in_varint & (byte >= 0x80)
        zigzag = zigzag * when(in_varint, 0x80).otherwise(1) + when(
            in_varint, byte - 0x80
        ).otherwise(0)
    return shiftright(zigzag, 1).bitwiseXOR(-zigzag.bitwiseAND(1)).cast("int")
