"""Reference models for the file-reading and record-format plans."""

import gzip
import math
import re
import struct
import zlib
from decimal import Decimal

from tests.model.common import (
    REMOTE_HOME,
    split_by_bytes,
    split_by_count,
    read_bytes,
    digest,
    group_rows,
    decode_lines,
    model,
    list_readable_files,
    split_lines,
    compute_text_stats,
    resolve_path,
)
from tests.model.scans import (
    TEXT_SUFFIXES,
    get_emitted_files,
    group_poll_entries_by_file,
    spans,
)

CHARSETS = (
    "UTF-8",
    "UTF-16",
    "UTF-16LE",
    "UTF-16BE",
    "ISO-8859-1",
    "US-ASCII",
    "WINDOWS-1252",
)
PERSON_SCHEMA = dict(
    id="int",
    fname="string",
    lname="string",
    age="int",
    gender="string",
    score="float",
    total="double",
)
QUOTED_FIELD_PATTERN = r'"(?:[^"\\]|\\["\\])*"'


def to_float32(number):
    try:
        return struct.unpack(">f", struct.pack(">f", number))[0]
    except OverflowError:
        return math.copysign(math.inf, number)


def parse_field(text, dtype):
    """Parse a field as the given data type, returning None if it is invalid."""
    if dtype == "string":
        return re.sub(r"\\(.)", r"\1", text[1:-1]) if text.startswith('"') else text
    if dtype == "int":
        return (
            int(text)
            if re.fullmatch(r"-?[0-9]+", text) and -(2**31) <= int(text) < 2**31
            else None
        )
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text):
        return None
    number = to_float32(float(text)) if dtype == "float" else float(text)
    return number if math.isfinite(number) else None


def parse_record(match, dtypes):
    values = (
        [parse_field(text, dtype) for text, dtype in zip(match.groups(), dtypes)]
        if match
        else [None]
    )
    return None if None in values else values


def parse_csv_line(line, dtypes):
    return parse_record(
        re.fullmatch(
            ",".join([f'({QUOTED_FIELD_PATTERN}|[^,"]*)'] * len(dtypes)), line
        ),
        dtypes,
    )


def parse_literal(line):
    field_patterns = (
        f"{name}=({QUOTED_FIELD_PATTERN if dtype == 'string' else '[^,}]*'})"
        for name, dtype in PERSON_SCHEMA.items()
    )
    return parse_record(
        re.fullmatch(r"\{" + ",".join(field_patterns) + r"\}", line),
        PERSON_SCHEMA.values(),
    )


def format_value(value, dtype):
    if dtype == "string":
        return '"' + re.sub(r'(["\\])', r"\\\1", value) + '"'
    if dtype == "int":
        return str(value)
    candidates = (f"{value:.{digits}e}" for digits in range(9))
    shortest = (
        repr(value)
        if dtype == "double"
        else next(
            candidate
            for candidate in candidates
            if to_float32(float(candidate)) == value
        )
    )
    text = f"{Decimal(shortest):f}"
    return text if "." in text else text + ".0"


def csv_to_literals(data):
    for line_num, line in enumerate(decode_lines(data), 1):
        if record := parse_csv_line(line, PERSON_SCHEMA.values()):
            fields = (
                f"{name}={format_value(value, dtype)}"
                for (name, dtype), value in zip(PERSON_SCHEMA.items(), record)
            )
            yield line_num, "{" + ",".join(fields) + "}"


def read_scanned_lines(t, polls):
    emitted_files = get_emitted_files(polls.values(), True, TEXT_SUFFIXES)
    return [
        line
        for entry in emitted_files
        for line in decode_lines(read_bytes(t.remote, entry.file_path))
    ]


@model
def scan_read_write(t):
    for dir_path, polls in t.polls.items():
        for file_num, lines in enumerate(
            filter(None, split_by_bytes(read_scanned_lines(t, polls), 16384))
        ):
            yield dir_path, file_num, f"output{file_num}.txt", *compute_text_stats(
                lines
            )


@model
def stream_scan_read_write(t):
    for dir_path, polls in t.polls.items():
        for file_num, lines in enumerate(
            split_by_count(read_scanned_lines(t, polls), 100)
        ):
            yield dir_path, file_num, f"output{file_num}.txt", *compute_text_stats(
                lines
            )


@model
def scan_and_read(t):
    for dir_path, polls in t.polls.items():
        emitted_files = get_emitted_files(polls.values(), False, TEXT_SUFFIXES)
        lines = [
            (e.polled_at, e.file_path, line)
            for e in emitted_files
            for line in decode_lines(read_bytes(t.remote, e.file_path))
        ]
        yield from ((dir_path, seq, *line) for seq, line in enumerate(lines, 1))


@model
def scan_and_read_switching(t):
    for scanner_id, control_id, polls in spans(t):
        for entry in get_emitted_files(polls, False, TEXT_SUFFIXES):
            for numbered_line in enumerate(
                decode_lines(read_bytes(t.remote, entry.file_path)), 1
            ):
                yield scanner_id, control_id, entry.polled_at, entry.entry_name, *numbered_line


@model
def text_files_export(t):
    return (
        (f.file_path, *line)
        for f in list_readable_files(t.remote, *TEXT_SUFFIXES)
        for line in enumerate(decode_lines(f.file_bytes), 1)
    )


def decoded(t):
    for file in list_readable_files(t.remote):
        charset = "UTF-8" if file.charset_name is None else file.charset_name.upper()
        data = file.file_bytes
        if charset in CHARSETS and not file.file_path.endswith((".gz", ".bin")):
            if charset == "UTF-16" and data[:2] not in (b"\xff\xfe", b"\xfe\xff"):
                charset = "UTF-16BE"
            yield file.file_path, split_lines(data.decode(charset, "replace"))


@model
def read_decoded_lines(t):
    return ((path, *line) for path, lines in decoded(t) for line in enumerate(lines, 1))


@model
def transcode_files(t):
    return ((path, *compute_text_stats(lines)) for path, lines in decoded(t) if lines)


def get_readable_requests(t):
    """Yield each reader ID with its requests for readable files, as (request ID, path, lines) tuples."""
    for reader_id, requests in group_rows(
        t.rows("read_requests", "request_id"), "reader_id"
    ).items():
        resolved_requests = [
            (request.request_id, resolve_path(REMOTE_HOME, request.file_name))
            for request in requests
        ]
        yield reader_id, [
            (*resolved, decode_lines(data))
            for resolved in resolved_requests
            if (data := read_bytes(t.remote, resolved[1])) is not None
        ]


@model
def read_named_files(t):
    for reader_id, files in get_readable_requests(t):
        output = [
            (request_id, path, line is None, line)
            for request_id, path, lines in files
            for line in [*lines, None]
        ]
        yield from ((reader_id, seq, *row) for seq, row in enumerate(output, 1))


@model
def stream_relay_files(t):
    for reader_id, files in get_readable_requests(t):
        for file_num, (request_id, path, lines) in enumerate(
            file for file in files if file[2]
        ):
            yield reader_id, file_num, request_id, path, *compute_text_stats(lines)


@model
def read_request_warnings(t):
    for request in t.rows("read_requests", "request_id"):
        path = resolve_path(REMOTE_HOME, request.file_name)
        if read_bytes(t.remote, path) is None:
            reason = (
                "missing"
                if path not in t.remote
                else "is_directory" if t.remote[path].is_dir else "unreadable"
            )
            yield request.request_id, request.reader_id, path, (
                reason if path else "empty_name"
            )


def get_latest_checkpoints(t, is_binary):
    latest_checkpoints = (
        rows[-1]
        for rows in group_rows(
            t.rows("read_checkpoints", "checkpoint_id"), "reader_id"
        ).values()
    )
    return [
        (row, read_bytes(t.remote, row.file_path) or b"")
        for row in latest_checkpoints
        if row.is_binary == is_binary
    ]


@model
def resume_from_line(t):
    for checkpoint, data in get_latest_checkpoints(t, False):
        for numbered_line in list(enumerate(decode_lines(data), 1))[
            max(checkpoint.lines_done, 0) :
        ]:
            yield checkpoint.reader_id, checkpoint.file_path, *numbered_line


@model
def resume_from_byte(t):
    for checkpoint, data in get_latest_checkpoints(t, True):
        for offset in range(max(checkpoint.bytes_done, 0), len(data), 4096):
            yield checkpoint.reader_id, checkpoint.file_path, offset, data[
                offset : offset + 4096
            ]


@model
def read_blocks(t):
    for file in list_readable_files(t.remote):
        for block_num, block in enumerate(split_by_count(file.file_bytes, 4096)):
            yield file.file_path, block_num, block_num * 4096, block


@model
def read_appended_bytes(t):
    for entries in group_poll_entries_by_file(t):
        data = read_bytes(t.remote, entries[0].file_path) or b""
        offset = 0
        for entry in entries:
            end = min(entry.byte_length, len(data))
            if end > offset:
                yield entry.file_path, entry.polled_at, offset, data[offset:end]
                offset = end


@model
def person_csv_load(t):
    for file in list_readable_files(t.local, ".csv"):
        for line_num, line in enumerate(decode_lines(file.file_bytes), 1):
            record = parse_csv_line(line, PERSON_SCHEMA.values())
            yield file.file_path, line_num, bool(record), *(record or [None] * 7), (
                None if record else line
            )


@model
def person_csv_to_literals(t):
    return (
        (file.file_path, *line)
        for file in list_readable_files(t.local, ".csv")
        for line in csv_to_literals(file.file_bytes)
    )


@model
def person_csv_to_sized_files(t):
    for dir_path, files in group_rows(
        list_readable_files(t.local, ".csv"), "dir_path"
    ).items():
        literals = [
            literal for file in files for _, literal in csv_to_literals(file.file_bytes)
        ]
        for file_num, lines in enumerate(filter(None, split_by_bytes(literals, 16384))):
            yield dir_path, file_num, *compute_text_stats(lines)


@model
def record_literals_to_csv(t):
    for file in list_readable_files(t.remote, ".rec"):
        for line_num, line in enumerate(decode_lines(file.file_bytes), 1):
            if record := parse_literal(line):
                yield file.file_path, line_num, *record


@model
def quoted_lines_to_sized_files(t):
    for file in list_readable_files(t.local, ".lst"):
        strings = [
            parse_field(line, "string")
            for line in decode_lines(file.file_bytes)
            if re.fullmatch(QUOTED_FIELD_PATTERN, line)
        ]
        for file_num, lines in enumerate(filter(None, split_by_bytes(strings, 100))):
            yield file.file_path, file_num, f"pattern0{file_num}.txt", *compute_text_stats(
                lines
            )


@model
def gzip_csv_read(t):
    for file in list_readable_files(t.remote, ".gz"):
        try:
            lines = decode_lines(gzip.decompress(file.file_bytes))
        except (OSError, EOFError, zlib.error):
            continue
        for line_num, line in enumerate(lines, 1):
            if record := parse_csv_line(line, ["string", "int", "double"]):
                yield file.file_path, line_num, *record


def get_writable_feeds(t):
    rows = t.rows("feed_records", "record_id")
    return group_rows(
        (r for r in rows if None not in vars(r).values() and math.isfinite(r.a_float)),
        "feed_id",
    ).items()


@model
def gzip_csv_write(t):
    for feed_id, rows in get_writable_feeds(t):
        yield from (
            (feed_id, line_num, row.message, row.an_int, row.a_float)
            for line_num, row in enumerate(rows, 1)
        )


def pack_record(message, a_float, an_int):
    length_prefix = (
        bytes([len(message)])
        if len(message) < 128
        else struct.pack(">BI", 128, len(message))
    )
    return length_prefix + message + struct.pack(">fi", to_float32(a_float), an_int)


@model
def binary_records_write(t):
    for feed_id, rows in get_writable_feeds(t):
        yield feed_id, len(rows), *digest(
            b"".join(
                pack_record(row.message.encode(), row.a_float, row.an_int)
                for row in rows
            )
        )


@model
def binary_records_read(t):
    for file in list_readable_files(t.remote, ".bin"):
        data, offset, record_num = file.file_bytes, 0, 1
        while offset < len(data) and data[offset] <= 128:
            has_long_prefix = data[offset] == 128
            start = offset + (5 if has_long_prefix else 1)
            end = start + (
                int.from_bytes(data[offset + 1 : start], "big")
                if has_long_prefix
                else data[offset]
            )
            if end + 8 > len(data):
                break
            message = data[start:end].decode("utf-8", "replace")
            yield file.file_path, record_num, offset, message, *struct.unpack(
                ">fi", data[end : end + 8]
            )
            offset, record_num = end + 8, record_num + 1
