"""Landed feed payloads: validation and flattening into record rows.

A landed payload is one fetch of a feed: ``payload_id, feed_id, url,
run_time, fetched_at, http_status, body`` where ``body`` is the raw response,
a gzip-compressed JSON array of records.  Spark has no gzip function for a
binary column, so an Arrow UDF decompresses each body and checks it strictly
(one complete gzip stream, UTF-8 JSON text, an array of one or more objects).

A body can hold any number of records: its text is read piece by piece and one
record at a time, so memory is needed for the compressed body and one record
only.  Bodies stay compressed until their records are wanted.  These leave
Python as JSON arrays of bounded length, which ``from_json`` turns into
``array<map<string,string>>``: every field as text and field names as delivered.
Numbers reach Spark as text, so their digits stay as delivered, however many.
"""

from __future__ import annotations

import codecs
import json
import re
import sys
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from municast.sources.history import FEED_FIELDS

# Reasons a payload is rejected, in the order the checks run.
REASON_HTTP_STATUS = "http_status"
REASON_EMPTY_BODY = "empty_body"
REASON_NOT_GZIP = "not_gzip"
REASON_TRUNCATED_GZIP = "truncated_gzip"
REASON_TRAILING_BYTES = "trailing_bytes"
REASON_NOT_UTF8 = "not_utf8"
REASON_INVALID_JSON = "invalid_json"
REASON_NOT_ARRAY = "not_array"
REASON_EMPTY_ARRAY = "empty_array"
REASON_NON_OBJECT = "non_object_record"

INSPECTION_SCHEMA = T.StructType(
    [
        T.StructField("reason", T.StringType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
        T.StructField("rewrite", T.BooleanType()),
    ]
)
INSPECTION_TYPE = pa.struct([("reason", pa.string()), ("n_records", pa.int64()), ("fields", pa.list_(pa.string())), ("rewrite", pa.bool_())])
# Bytes of a body's text that are read at once, and characters of an array of records.
PIECE = 1 << 20
# No JSON error shows more characters than this after the place where text was cut.
MARGIN = 16
# Nested levels that Spark's JSON parser surely reads.
DEEPEST = 500
RECORDS_TYPE = "array<map<string,string>>"
PAYLOAD_KEYS = ["payload_id", "feed_id", "run_time"]
# Holds the fields that can't be columns of their own.
OTHER_FIELDS = "other_fields"
# Starts the text of a number while a payload is rewritten.
NUMBER_MARK = f"number-{uuid.uuid4().hex}:"
DIGITS = re.compile(f'"{NUMBER_MARK}([^"]*)"')
SPACE = re.compile(r"[ \t\n\r]*")
BETWEEN_RECORDS = re.compile(r"\}[ \t\n\r]*,[ \t\n\r]*\{")

# The UDF below runs in Python workers, which need not have this package
# installed: ship this module's functions to them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Unusable(Exception):
    """Tells why a body is rejected."""


def _text(body: bytes | memoryview) -> Iterator[str]:
    """The text of a body, piece by piece."""
    body = memoryview(body)
    inflater = zlib.decompressobj(wbits=31)
    decoder, is_text = codecs.getincrementaldecoder("utf-8")(), True
    read = 0
    while read < len(body) and not inflater.eof:
        data, raw = body[read : read + PIECE], None
        read += len(data)
        while not inflater.eof and (raw is None or len(data) or len(raw) == PIECE):
            try:
                raw = inflater.decompress(data, PIECE)
            except zlib.error:
                raise Unusable(REASON_NOT_GZIP) from None
            data = inflater.unconsumed_tail
            if is_text:
                try:
                    piece = decoder.decode(raw, final=inflater.eof)
                except UnicodeDecodeError:  # the rest can still show that the body is broken
                    is_text = False
                else:
                    yield piece
    if not inflater.eof:
        raise Unusable(REASON_TRUNCATED_GZIP)
    if inflater.unused_data or read < len(body):
        raise Unusable(REASON_TRAILING_BYTES)
    if not is_text:
        raise Unusable(REASON_NOT_UTF8)


class _Values:
    """Reads JSON values one after the other from pieces of text."""

    def __init__(self, pieces: Iterator[str]):
        self.pieces, self.text, self.at, self.numbers, self.is_new = pieces, "", 0, False, False
        self.decode = json.JSONDecoder(parse_int=self._number, parse_float=self._number, parse_constant=self._no_number).raw_decode

    def _number(self, digits: str) -> str:
        self.numbers = True
        return NUMBER_MARK + digits

    def _no_number(self, name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    def _more(self) -> bool:
        """Hold at least twice the text that is not read yet, if there is as much."""
        held = [self.text[self.at :]]
        missing = max(1, len(held[0]))
        while missing > 0 and (piece := next(self.pieces, None)) is not None:
            held.append(piece)
            missing -= len(piece)
        if len(held) == 1:
            return False
        self.text, self.at, self.is_new = "".join(held), 0, True
        return True

    def mark(self) -> str:
        """The next character other than white space; empty at the end."""
        while True:
            self.at = SPACE.match(self.text, self.at).end()
            if self.at < len(self.text) or not self._more():
                return self.text[self.at : self.at + 1]

    def value(self) -> tuple[object, str]:
        """The value that starts here, and its text."""
        while True:
            wrong = None
            try:
                value, end = self.decode(self.text, self.at)
            except json.JSONDecodeError as err:
                wrong, end = err, len(self.text) if err.msg.startswith("Unterminated string") else err.pos
            # What looks wrong, or like a whole number, may go on in the next piece.
            if end + MARGIN > len(self.text) and self._more():
                continue
            if wrong:
                raise wrong
            start, self.at = self.at, end
            return value, self.text[start:end]


    def several(self) -> tuple[list, str]:
        """The values that start here, and their text: up to what looks like the
        last end of a record in the text held, if that is one, else one value."""
        if self.is_new:
            self.is_new, last = False, None
            for last in BETWEEN_RECORDS.finditer(self.text, max(self.at, len(self.text) - (PIECE >> 4))):
                pass
            text = self.text[self.at : last.start() + 1] if last else ""
            try:
                found, end = self.decode(f"[{text}]")
            except (ValueError, RecursionError):
                end = 0
            if text and end == len(text) + 2:
                self.at = last.start() + 1
                return found, text
        value, text = self.value()
        return [value], text


def _records(values: _Values) -> Iterator[tuple[list[dict], str]]:
    """The records of a body, some at a time with their text.  Raises
    :class:`Unusable`, at the latest after the last record."""
    reason = None
    try:
        if values.mark() != "[":
            values.value()
            reason = REASON_NOT_ARRAY
        else:
            values.at += 1
            if values.mark() == "]":
                values.at += 1
                reason = REASON_EMPTY_ARRAY
            while not reason or reason == REASON_NON_OBJECT:
                found, text = values.several()
                if not all(isinstance(value, dict) for value in found):
                    reason = REASON_NON_OBJECT
                elif not reason:
                    yield found, text
                mark = values.mark()
                values.at += 1
                if mark == "]":
                    break
                if mark != ",":
                    raise ValueError("no comma between records")
                values.mark()
        if values.mark():
            raise ValueError("text after the end")
    except (ValueError, RecursionError):  # nested too deeply to parse counts as invalid
        for _ in values.pieces:  # a broken body is reported as that
            pass
        reason = REASON_INVALID_JSON
    if reason:
        raise Unusable(reason)


def examine_body(body: bytes | memoryview | None) -> tuple[str | None, int | None, list[str] | None, bool | None]:
    """Check one body: ``(reason, n_records, fields, rewrite)``; reason is None
    when usable, ``rewrite`` tells whether its values must become text for Spark."""
    if body is None or len(body) == 0:
        return REASON_EMPTY_BODY, None, None, None
    values, n, fields, brackets = _Values(_text(body)), 0, set(), 1
    try:
        for records, text in _records(values):
            n += len(records)
            fields.update(*records)
            # A flat feed closes one bracket per record and one at the end.
            brackets += text.count("]") + text.count("}") - len(records)
    except Unusable as err:
        return str(err), None, None, None
    return None, n, sorted(fields), values.numbers or brackets > DEEPEST


def record_arrays(body: bytes | memoryview, rewrite: bool) -> Iterator[str]:
    """The records of a usable body as JSON arrays of about :data:`PIECE` characters."""
    held, size = [], 0
    for records, text in _records(_Values(_text(body))):
        held.append(",".join(map(_flat, records)) if rewrite else text)
        size += len(held[-1])
        if size >= PIECE // 2:
            yield f"[{','.join(held)}]"
            held, size = [], 0
    if held:
        yield f"[{','.join(held)}]"


def inspect_body(body: bytes | None) -> tuple[str | None, int | None, list[str] | None, str | None]:
    """Check one body: ``(reason, n_records, fields, text)``, with the whole text of a usable one."""
    reason, n, fields, rewrite = examine_body(body)
    text = None if reason else f"[{','.join(a[1:-1] for a in record_arrays(body, rewrite))}]"
    return reason, n, fields, text


def _flat(record: dict) -> str:
    """The record with every value as the text that it is stored as.

    Nested values become JSON text: ``from_json`` gives up on records nested
    very deeply, and changes or refuses some numbers.
    """
    compact = lambda v: json.dumps(v, ensure_ascii=False, separators=(",", ":"))

    def stored(v):
        if isinstance(v, (dict, list)):
            return DIGITS.sub(r"\1", compact(v))
        return v.removeprefix(NUMBER_MARK) if isinstance(v, str) else v

    return compact({k: stored(v) for k, v in record.items()})


def _views(bodies: pa.Array) -> Iterator[memoryview | None]:
    """The bodies of an Arrow batch, not copied."""
    return (memoryview(b.as_buffer()) if b.is_valid else None for b in bodies)


def _inspect(bodies: pa.Array) -> pa.Array:
    """:func:`examine_body` over an Arrow batch."""
    found = [dict(zip(INSPECTION_SCHEMA.names, examine_body(b))) for b in _views(bodies)]
    return pa.array(found, INSPECTION_TYPE)


def _whole_text(bodies: pa.Array) -> pa.Array:
    return pa.array([inspect_body(b)[3] for b in _views(bodies)], pa.string())


# Declared as not deterministic, so that Spark never copies the call, for
# instance into a filter, and decompresses each body once.
inspect_bodies = F.arrow_udf(_inspect, INSPECTION_SCHEMA).asNondeterministic()
whole_text = F.arrow_udf(_whole_text, T.StringType())


def gate_payloads(payloads: DataFrame) -> DataFrame:
    """Every payload with ``accepted, reason, n_records`` and, if accepted, the
    ``fields`` of its records, and the records themselves, ``packed`` for
    :func:`unpack_records`.

    ``text`` has the whole text of an accepted body and is only worked out where
    it is used: drop it before keeping the result.  A failed HTTP status rejects
    a payload whatever its body.
    """
    inspected = payloads.withColumn("_inspection", inspect_bodies(F.col("body")))
    failed = F.col("http_status") >= 400
    reason = F.when(failed, F.lit(REASON_HTTP_STATUS)).otherwise(F.col("_inspection.reason"))
    usable = reason.isNull()
    return inspected.select(
        *[c for c in payloads.columns if c != "body"],
        usable.alias("accepted"),
        reason.alias("reason"),
        F.when(usable, F.col("_inspection.n_records")).alias("n_records"),
        F.when(usable, F.col("_inspection.fields")).alias("fields"),
        F.when(usable, F.struct("body", "_inspection.rewrite")).alias("packed"),
        whole_text(F.when(usable, F.col("body"))).alias("text"),
    )


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrays of records, each with its payload's keys; the body and whether to
    rewrite it come last."""
    for batch in batches:
        keys, rewrite = batch.columns[:-2], batch.column(batch.num_columns - 1)
        for i, body in enumerate(_views(batch.column(batch.num_columns - 2))):
            for text in record_arrays(body, rewrite[i].as_py()):
                yield pa.RecordBatch.from_arrays([*[k.slice(i, 1) for k in keys], pa.array([text])], names=[*batch.schema.names[:-2], "text"])


def unpack_records(accepted: DataFrame, keys: list[str]) -> DataFrame:
    """One row per record of accepted payloads: ``keys`` plus ``rec`` (a map)."""
    bodies = accepted.select(*keys, "packed.body", "packed.rewrite")
    schema = T.StructType([*bodies.schema.fields[:-2], T.StructField("text", T.StringType())])
    return bodies.mapInArrow(_unpack, schema).select(*keys, F.explode(parse_records("text")).alias("rec"))


def parse_records(text: Column | str) -> Column:
    """A validated body's text as ``array<map<string,string>>``."""
    return F.from_json(F.col(text) if isinstance(text, str) else text, RECORDS_TYPE)


def payload_fields(payloads: DataFrame) -> list[str]:
    """Names found in ``fields`` of any row, and all known feed fields.

    Only the distinct names reach the driver: the schema of the feed.
    """
    names = {r[0] for r in payloads.select(F.explode("fields")).distinct().collect()}
    return order_fields(names | set(FEED_FIELDS))


def order_fields(names: set[str] | list[str]) -> list[str]:
    """Feed fields first in feed order, then any other fields by name."""
    names = set(names)
    known = [f for f in FEED_FIELDS if f in names]
    return known + sorted(names - set(known))


def explode_records(gated: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per record of accepted payloads: ``keys`` plus ``rec`` (a map)."""
    return unpack_records(gated.where(F.col("accepted")), keys or PAYLOAD_KEYS)


def split_fields(fields: list[str], keys: list[str]) -> tuple[list[str], list[str]]:
    """Fields that become columns beside ``keys``, and those that can't.

    Spark tells columns apart by more than case.  Of names that differ only by
    case, a known feed field has the column, else the first by name.
    """
    taken, columns, others = {OTHER_FIELDS, ""} | {k.lower() for k in keys}, [], []
    for name in order_fields(fields):
        (others if name.lower() in taken else columns).append(name)
        taken.add(name.lower())
    return columns, others


def records_to_columns(records: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Turn each record map into text columns, one per field (null if absent).

    Fields that can't be columns are kept in a map, ``other_fields``, which
    only a result with such fields has.
    """
    columns, others = split_fields(fields, keys)
    found = [F.col("rec").getItem(f).alias(f) for f in columns]
    if others:
        found.append(F.map_filter("rec", lambda name, _: name.isin(others)).alias(OTHER_FIELDS))
    return records.select(*keys, *found)
