"""Proto3 wire format encoding for flat messages of strings and integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchtally.functions.arithmetic import as_column

_VARINT = 0
_LENGTH_DELIMITED = 2


def encode_varint(value: Column | str) -> Column:
    """Encode an integer as a little-endian base-128 varint. Negative numbers take ten bytes."""
    value = as_column(value).cast("long")

    def append_byte(encoded: Column, shift: Column) -> Column:
        remaining_bits = F.call_function("shiftrightunsigned", value, shift)
        continuation_bit = F.when(remaining_bits.between(0, 0x7F), 0).otherwise(0x80)
        return F.concat(
            encoded, _encode_byte(remaining_bits.bitwiseAND(0x7F) + continuation_bit)
        )

    # Unrolling the 7-bit groups would make a message's generated code too large for the JVM to compile.
    shifts = F.sequence(F.lit(0), F.length(F.bin(value)) - 1, F.lit(7))
    multi_byte_varint = F.aggregate(shifts, F.lit(b""), append_byte)
    return F.when(value.between(0, 0x7F), _encode_byte(value)).otherwise(
        multi_byte_varint
    )


def encode_integer_field(field_number: int, value: Column | str) -> Column:
    """Encode an int32, int64 or enum field, omitting the default value 0."""
    field = F.concat(_encode_tag(field_number, _VARINT), encode_varint(value))
    return F.when(as_column(value) != 0, field).otherwise(F.lit(b""))


def encode_string_field(field_number: int, value: Column | str) -> Column:
    """Encode a UTF-8 string field, omitting the default empty string."""
    value = as_column(value)
    length = encode_varint(F.octet_length(value))
    field = F.concat(
        _encode_tag(field_number, _LENGTH_DELIMITED), length, value.cast("binary")
    )
    return F.when(value != "", field).otherwise(F.lit(b""))


def _encode_byte(value: Column) -> Column:
    return F.substring(F.lit(bytes(range(256))), value.cast("int") + 1, 1)


def _encode_tag(field_number: int, wire_type: int) -> Column:
    if not 1 <= field_number <= 15:
        raise ValueError("only the field numbers 1 to 15 have a one-byte tag")
    return F.lit(bytes([field_number << 3 | wire_type]))
