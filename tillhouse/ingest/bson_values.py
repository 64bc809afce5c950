"""Convert a single BSON 1.1 document (bsonspec.org) to a JSON string.

Numbers keep full precision. Datetimes are encoded as ISO 8601, ObjectIds as hexadecimal and binary data as Base64.
A value with no JSON equivalent becomes a type-tagged object, such as ``{"$numberDouble": "nan"}``.
"""

import base64
import json
import math
import struct
import sys
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def document_to_json(document: bytes) -> str | None:
    """Return the document as a single line of JSON, or None if it is corrupt."""
    reader = _BsonReader(document)
    try:
        json_text = reader.members(named=True)
    except (ValueError, RecursionError):
        return None
    return json_text if reader.position == len(document) else None


class _BsonReader:
    """Decodes the values of a BSON document to JSON text. Raises ``ValueError`` on corrupt input."""

    def __init__(self, data: bytes) -> None:
        self.data, self.position = data, 0

    def members(self, named: bool) -> str:
        end = self.position + self._number("<i")
        members = []
        while type_code := self._number("B"):
            name = _encode_json_string(self._name())
            value = self._value(type_code)
            members.append(f"{name}:{value}" if named else value)
        if self.position != end:
            raise ValueError("The document doesn't end where its length says")
        return ("{%s}" if named else "[%s]") % ",".join(members)

    def _value(self, type_code: int) -> str:
        match type_code:
            case 0x01:
                value = self._number("<d")
                return (
                    repr(value)
                    if math.isfinite(value)
                    else _typed(numberDouble=_encode_json_string(repr(value)))
                )
            case 0x02 | 0x0E:
                return self._string()
            case 0x03 | 0x04:
                return self.members(named=type_code == 0x03)
            case 0x05:
                return _encode_json_string(
                    base64.b64encode(self._bytes(self._number("<I") + 1)[1:]).decode()
                )
            case 0x06 | 0x0A:
                return "null"
            case 0x07:
                return _encode_json_string(self._bytes(12).hex())
            case 0x08:
                return json.dumps(self._number("?"))
            case 0x09:
                return _format_datetime(self._number("<q"))
            case 0x0B:
                return _typed(
                    regex=_encode_json_string(self._name()),
                    options=_encode_json_string(self._name()),
                )
            case 0x0C:
                return _typed(ref=self._string(), id=self._value(0x07))
            case 0x0D:
                return _typed(code=self._string())
            case 0x0F:
                self._bytes(4)
                return _typed(code=self._string(), scope=self.members(named=True))
            case 0x10 | 0x12:
                return str(self._number("<i" if type_code == 0x10 else "<q"))
            case 0x11:
                return _typed(timestamp=str(self._number("<Q")))
            case 0x13:
                return _decode_decimal128(int.from_bytes(self._bytes(16), "little"))
            case 0x7F:
                return _typed(maxKey="1")
            case 0xFF:
                return _typed(minKey="1")
        raise ValueError(f"BSON has no type {type_code:#04x}")

    def _bytes(self, count: int) -> bytes:
        start, self.position = self.position, self.position + count
        if self.position > len(self.data):
            raise ValueError("A value runs beyond its document")
        return self.data[start : self.position]

    def _number(self, fmt: str) -> int | float:
        return struct.unpack(fmt, self._bytes(struct.calcsize(fmt)))[0]

    def _name(self) -> str:
        return self._bytes(self.data.index(0, self.position) + 1 - self.position)[
            :-1
        ].decode()

    def _string(self) -> str:
        raw_bytes = self._bytes(self._number("<I"))
        if not raw_bytes.endswith(b"\0"):
            raise ValueError("A string lacks its end mark")
        return _encode_json_string(raw_bytes[:-1].decode())


def _encode_json_string(text: str) -> str:
    return json.encoder.encode_basestring(text)


def _typed(**members: str) -> str:
    return "{" + ",".join(f'"${name}":{value}' for name, value in members.items()) + "}"


def _format_datetime(epoch_millis: int) -> str:
    try:
        return _encode_json_string(
            (_EPOCH + timedelta(milliseconds=epoch_millis)).isoformat()
        )
    except OverflowError:
        return _typed(date=str(epoch_millis))


def _decode_decimal128(bits: int) -> str:
    """Decode an IEEE 754 decimal128 with a binary coefficient. Coefficients over 34 digits are treated as zero."""
    sign = "-" * (bits >> 127)
    combination = bits >> 122 & 0b11111
    if combination >= 0b11110:
        return _typed(
            numberDecimal=_encode_json_string(
                "nan" if combination & 1 else f"{sign}inf"
            )
        )
    coefficient = bits & (1 << 113) - 1
    exponent = (bits >> 113 & 0x3FFF) - 6176
    if combination >= 0b11000 or coefficient >= 10**34:
        return "0"
    return str(Decimal(f"{sign}{coefficient}E{exponent}"))
