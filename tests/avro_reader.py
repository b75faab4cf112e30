"""Reads framed Avro messages one byte after the other, as a measure for the decoder that works on whole columns."""

_MAX_VARINT_BYTES = 10


class _BodyError(Exception):
    pass


def read_long(buf: bytes, pos: int) -> tuple[int, int]:
    result = 0
    shift = 0
    for i in range(_MAX_VARINT_BYTES):
        if pos >= len(buf):
            raise _BodyError
        b = buf[pos]
        pos += 1
        if i == _MAX_VARINT_BYTES - 1 and b > 1:
            raise _BodyError
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return (result >> 1) ^ -(result & 1), pos
        shift += 7
    raise _BodyError


def _read_nullable_string(buf: bytes, pos: int) -> tuple[str | None, int]:
    branch, pos = read_long(buf, pos)
    if branch == 0:
        return None, pos
    if branch != 1:
        raise _BodyError
    size, pos = read_long(buf, pos)
    if size < 0 or pos + size > len(buf):
        raise _BodyError
    try:
        return buf[pos:pos + size].decode("utf-8"), pos + size
    except UnicodeDecodeError as exc:
        raise _BodyError from exc


def decode_framed(value: bytes | None, layout: list[tuple[str, str]]) -> dict:
    """Decode one framed message for a flat record layout ``[(name, "long" | "string")]``.

    Returns the fields plus ``schema_id`` and ``reason`` ('null', 'header',
    'body' or None when the value decodes).
    """
    out: dict = {name: None for name, _ in layout}
    out["schema_id"] = None
    if value is None:
        out["reason"] = "null"
        return out
    buf = bytes(value)
    if len(buf) < 5:
        out["reason"] = "header"
        return out
    pos = 5
    try:
        decoded = {}
        for name, kind in layout:
            decoded[name], pos = read_long(buf, pos) if kind == "long" else _read_nullable_string(buf, pos)
        if pos != len(buf):
            raise _BodyError
        for name, _ in layout:
            value_ = decoded[name]
            if isinstance(value_, int) and not -(2**63) <= value_ < 2**63:
                raise _BodyError
        out.update(decoded)
        out["schema_id"] = int.from_bytes(buf[:5], "big")
        out["reason"] = None
    except _BodyError:
        out["reason"] = "body"
    return out
