"""Generate a small edge-case dataset: nulls, duplicates, ties, invalid names, corrupt files and hot keys.

All data is synthetic, including the person records, hosts, log lines and corrupted file contents.
"""

import gzip
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spoolway.schemas import TABLE_SCHEMAS
from tests.model.common import SERVER, get_parent_dir
from tests.model.files import pack_record

START_TIME = datetime(2024, 3, 4)
NAN, INF = float("nan"), float("inf")
WORDS = [
    "",
    " ",
    "a",
    "plain words",
    "ü€📦",
    'say "hi"',
    "back\\slash",
    "a,b",
    " \x85\x0c",
    "﻿mark",
    "x" * 900,
]
FILE_STEMS = [
    "a",
    "B",
    ".hidden",
    "_under",
    "with space",
    "100%",
    "a+b=c",
    "[1]",
    "é",
    "é",
    "📦",
    "～",
    "z",
]
DECIMALS = [
    "7",
    "-0",
    "9.25",
    "1e3",
    "1.5E-7",
    "2e23",
    "16777217",
    "0.1",
    "3.4e38",
    "1e39",
    "1e400",
    "4.9e-324",
]
BAD_NUMBERS = ["", "+1", "1.", ".5", "NaN", " 1", "0x1", "1f", "٣"]
INTEGERS = ["1", "-7", "007", "2147483647", "-2147483648", "2147483648", "30", "41"]
PATTERNS = [None, "", r".*\.log", r"(?i).*\.LOG", "log", r"a\.txt|B.*", "*.txt", "a)(b"]
REMOTE_DIRS = [
    "/",
    "/data/hot",
    "/data/hot",
    "/data/hot/sub.log",
    "/data/ho",
    "/user/flow",
    "/user/flow/in put",
]
LOCAL_DIRS = [
    "/edge/data",
    "/edge/data/local",
    "/edge/data/local",
    "/edge/data/x=1",
    "/edge/mirror",
]


class RecordingGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.next_id = 1 << 40
        self.remote = self.tree(
            REMOTE_DIRS,
            ["txt", "log", "log", "txt", "LOG", "dat", "dat", "rec", "gz", "bin"],
            130,
        )
        self.local = self.tree(LOCAL_DIRS, ["csv", "csv", "lst", "txt"], 40)
        self.add_mirror()

    def chance(self, probability):
        return self.random.random() < probability

    def new_id(self):
        self.next_id += self.pick([1, 1, 2, 1000, 1 << 33])
        return self.next_id

    def moment(self):
        return START_TIME + timedelta(hours=self.random.randrange(72))

    def with_repeats(self, rows):
        return (
            rows
            + self.random.choices(rows, k=len(rows) // 6)
            + [self.pick(rows)] * (len(rows) // 8)
        )

    def text(self, make_line, max_lines=12):
        lines = [
            make_line() + self.pick(["\n", "\n", "\r", "\r\n"])
            for _ in range(self.random.randrange(max_lines))
        ]
        return "".join(lines) + (make_line() if self.chance(0.3) else "")

    def log_line(self):
        return (
            "y" * self.pick([5000, 8191, 17000])
            if self.chance(0.03)
            else self.pick(WORDS)
        )

    def quoted(self):
        valid_literal = (
            '"' + self.pick(WORDS[:-1]).replace("\\", "\\\\").replace('"', '\\"') + '"'
        )
        return (
            self.pick([valid_literal[:-1], '"a\\n"', valid_literal + " ", "bare"])
            if self.chance(0.06)
            else valid_literal
        )

    def number(self, candidates):
        return self.pick(BAD_NUMBERS if self.chance(0.03) else candidates)

    def person(self):
        strings = [self.quoted() for _ in range(3)]
        numbers = [
            self.number(candidates)
            for candidates in (INTEGERS, INTEGERS, DECIMALS, DECIMALS)
        ]
        return [numbers[0], *strings[:2], numbers[1], strings[2], *numbers[2:]][
            : 6 if self.chance(0.05) else 7
        ]

    def literal(self):
        field_names = "id", "fname", "lname", "age", "gender", "score", "total"
        return (
            "{"
            + ",".join(
                f"{name}={value}" for name, value in zip(field_names, self.person())
            )
            + "}"
        )

    def spoil(self, data):
        offset = self.random.randrange(len(data) + 1)
        invalid_bytes = self.pick(
            [b"\xff", b"\xe2\x82", b"\xed\xa0\x80", b"\xd8\x00", b"\x81"]
        )
        return (
            self.pick([data[:offset], data[:offset] + invalid_bytes + data[offset:]])
            if self.chance(0.3)
            else data
        )

    def file_content(self, suffix):
        """Return a file's bytes and its declared charset."""
        if suffix == "dat":
            charset = self.pick(
                [
                    "UTF-16",
                    "utf-16",
                    "UTF-16LE",
                    "UTF-16BE",
                    "iso-8859-1",
                    "US-ASCII",
                    "windows-1252",
                ]
            )
            codec = (
                self.pick(["utf-16", "utf-16-be"])
                if charset.upper() == "UTF-16"
                else charset
            )
            data = self.spoil(self.text(self.log_line).encode(codec, "replace"))
            return data, self.pick(["x-unknown", ""]) if self.chance(0.1) else charset
        if suffix == "gz":
            data = self.text(
                lambda: ",".join(
                    [self.quoted(), self.number(INTEGERS), self.number(DECIMALS)]
                )
            ).encode()
            return (
                self.spoil(
                    gzip.compress(data[:25], mtime=0)
                    + gzip.compress(data[25:], mtime=0)
                ),
                None,
            )
        if suffix == "bin":
            messages = [
                self.pick([b"", b"m" * 127, b"m" * 128, b"\xc3", "📦".encode() * 1500])
                for _ in range(6)
            ]
            return (
                self.spoil(
                    b"".join(
                        pack_record(message, self.pick([0.1, NAN, -INF]), -5)
                        for message in messages
                    )
                ),
                None,
            )
        line_factories = {
            "csv": lambda: ",".join(self.person()),
            "rec": self.literal,
            "lst": self.quoted,
        }
        return (
            self.spoil(
                self.text(
                    line_factories.get(suffix, self.log_line),
                    70 if suffix in line_factories else 12,
                ).encode()
            ),
            None,
        )

    def tree(self, dir_paths, suffixes, max_files):
        files = {}
        for _ in range(max_files):
            suffix = self.pick(suffixes)
            path = (
                f"{self.pick(dir_paths).rstrip('/')}/{self.pick(FILE_STEMS)}.{suffix}"
            )
            data, charset = self.file_content(suffix)
            files[path] = self.file(path, self.pick([data] * 12 + [b"", None]), charset)
        for dir_path in [*dir_paths, "/empty"]:
            self.add_folder(files, dir_path)
        return files

    def file(self, path, data, charset=None):
        length = 77 if data is None else len(data)
        return dict(
            file_path=path,
            is_dir=False,
            mtime_ms=self.random.randrange(6),
            byte_length=length,
            replicas=3,
        ) | {
            "charset_name": charset,
            "file_bytes": data,
        }

    @staticmethod
    def add_folder(files, path):
        while path not in files:
            files[path] = dict(
                file_path=path, is_dir=True, mtime_ms=9, byte_length=0, replicas=0
            )
            path = get_parent_dir(path)

    def add_mirror(self):
        self.add_folder(self.remote, "/user/flow/deep")
        self.remote["/user/flow/deep/below.txt"] = self.file(
            "/user/flow/deep/below.txt", b"below a file"
        )
        self.local["/edge/mirror/deep"] = self.file(
            "/edge/mirror/deep", b"not a folder"
        )
        for path, row in self.remote.items():
            if (
                path.startswith("/user/flow/")
                and not row["is_dir"]
                and "/deep/" not in path
                and self.chance(0.8)
            ):
                mirror_path = path.replace("/user/flow", "/edge/mirror")
                data = row["file_bytes"] or b""
                self.add_folder(
                    self.local,
                    mirror_path if self.chance(0.1) else get_parent_dir(mirror_path),
                )
                self.local.setdefault(
                    mirror_path,
                    self.file(
                        mirror_path,
                        self.pick([data, data, data[::-1], data + b"!", None]),
                    ),
                )

    def user_name(self, paths, home_dir):
        path = self.pick(paths)
        edge_cases = [
            None,
            "",
            "/nowhere",
            path + "/",
            path.upper(),
            " " + path,
            "/" + path,
            "/." + path,
        ]
        return (
            self.pick(edge_cases)
            if self.chance(0.2)
            else self.pick([path, path.removeprefix(home_dir + "/")])
        )

    def remote_files(self):
        return list(self.remote.values())

    def local_files(self):
        return list(self.local.values())

    def dir_listings(self):
        rows = []
        for dir_path in sorted({*REMOTE_DIRS, "/gone"}):
            children = [
                row
                for path, row in self.remote.items()
                if path != "/" and get_parent_dir(path) == dir_path
            ]
            is_dir_by_name = {
                row["file_path"].rpartition("/")[2]: row["is_dir"] for row in children
            } | {"lost.txt": False}
            entry_stats = {
                name: (self.pick([-1, 0, 0, 1, 2]), 0) for name in is_dir_by_name
            }
            for poll_no, polled_at in enumerate(
                sorted({self.moment() for _ in range(14)})
            ):
                rows.append((dir_path, polled_at, "only a folder", True, 0, 999))
                for name, is_dir in is_dir_by_name.items() if self.chance(0.9) else ():
                    if self.chance(0.3):
                        entry_stats[name] = self.pick(
                            [entry_stats[name][0], poll_no, poll_no + 1]
                        ), self.pick([0, 3, 40, 900, 1 << 33])
                    if self.chance(0.8):
                        rows.append(
                            (
                                dir_path,
                                polled_at,
                                name,
                                is_dir,
                                entry_stats[name][1],
                                entry_stats[name][0],
                            )
                        )
        return self.with_repeats(rows)

    def operator_configs(self):
        rows = []
        files = sorted(path for path, row in self.remote.items() if not row["is_dir"])
        templates = [
            "out/%FILENUM.txt",
            "%HOST/%PROCID-%PEID-%PELAUNCHNUM-%TIME",
            "same.txt",
            "%DATE",
            files[0] + "/x",
        ]
        templates += ["same.txt/below", "out"]
        for operator_id in range(240):
            kind = (
                "sink"
                if operator_id < 60
                else self.pick(["scan", "source", "source", "sink", "copy"])
            )
            paths = (
                REMOTE_DIRS
                if kind == "scan"
                else [*templates, "/data"] if operator_id < 60 else files[:40]
            )
            path = self.user_name(paths if self.chance(0.8) else files, "/user/flow")
            if self.chance(0.2):
                path = self.pick([SERVER, "pfs://", "dfs://other:1"]) + self.pick(
                    [*files[:3], "", "/data/hot/"]
                )
            limits = {
                "bytes_per_file": self.pick([1, 50, 2000, 0, -1, (1 << 63) - 1]),
                "tuples_per_file": self.pick([1, 7, 7, 0, -1]),
                "time_per_file": self.pick([0.1, 600.0, 1800.5, 0.0, -0.5, INF, NAN]),
            }
            row = {name: limit for name, limit in limits.items() if self.chance(0.3)}
            row |= dict(
                operator_id=operator_id,
                job_id=self.random.randrange(45),
                op_kind=kind,
                path_param=path,
            )
            row |= dict(
                has_input=self.chance(0.1),
                is_consistent=self.flag(),
                strict_mode=self.flag(),
            )
            row["fs_uri"] = self.pick([None, SERVER, "pfs:///", "no uri", ""])
            row["name_pattern"] = self.pick(PATTERNS)
            row["sleep_time"] = self.pick(
                [None, 0.0, 3600.0, 20000.5, -1.0, NAN, 1e300]
            )
            row["init_delay"] = self.pick([None, None, 0.0, 0.1, 7200.0, -5.0, INF])
            row["temp_file"] = self.pick(
                [
                    None,
                    None,
                    "",
                    "tmp/%PEID",
                    "tmp/%X",
                    "/%TIME/%FILENUM",
                    "out/x",
                    "../",
                ]
            )
            row["time_format"] = self.pick(
                [None, "", "yyyy/MM/dd'T'HH", "HHmmssSSS", "yyyyyMMM"]
            )
            row["charset_name"] = self.pick(
                [
                    None,
                    "utf-16le",
                    "UTF-16BE",
                    "ISO-8859-1",
                    "windows-1252",
                    "UTF-16",
                    "",
                ]
            )
            row["close_on_marker"] = self.flag()
            host = self.pick(["node1.example", "%FILENUM", None])
            row["runtime"] = self.pick(
                [None, dict(host_name=host, process_name="1@n", element_no=5)]
            )
            rows.append(row)
        valid_sink_config = dict(
            has_input=False, path_param="hot%FILENUM", tuples_per_file=None
        )
        rows[0] |= valid_sink_config | dict(
            bytes_per_file=3000, time_per_file=None, close_on_marker=True
        )
        rows[1] |= valid_sink_config | dict(
            bytes_per_file=None, time_per_file=9000.0, close_on_marker=False
        )
        return rows

    def flag(self):
        return self.pick([True, False, None])

    def hot_id(self, num_ids):
        return self.pick(
            [0, 0, 1, self.random.randrange(num_ids), self.random.randrange(num_ids)]
        )

    def scan_controls(self):
        paths = [*REMOTE_DIRS, "/empty", next(iter(self.remote))]
        rows = [
            (
                self.new_id(),
                self.hot_id(9),
                self.moment(),
                self.user_name(paths, "/user/flow"),
            )
            for _ in range(120)
        ]
        return self.with_repeats(rows)

    def read_requests(self):
        paths = list(self.remote)
        rows = [
            (
                self.new_id(),
                self.hot_id(9),
                self.moment(),
                self.user_name(paths, "/user/flow"),
            )
            for _ in range(120)
        ]
        return self.with_repeats(rows)

    def read_checkpoints(self):
        positions = [-3, 0, 0, 1, 2, 5, 4096, (1 << 63) - 1]
        return [
            (
                self.new_id(),
                self.random.randrange(70),
                self.moment(),
                self.pick([*self.remote, "/nowhere"]),
            )
            + (self.chance(0.5), self.pick(positions), self.pick(positions))
            for _ in range(150)
        ]

    def sink_tuples(self):
        names = [
            None,
            "",
            "a.txt",
            "A.txt",
            "n%FILENUM",
            "t/%TIME",
            "5%.txt",
            "n0",
            "%FILENUM_%TIME",
            "../up",
            "%HOST",
        ]
        rows = [(self.new_id(), 0, START_TIME, True, None, None)]
        name_by_sink = {}
        now = START_TIME
        for _ in range(1500):
            sink_id = self.pick([self.hot_id(60)] * 20 + [999])
            now += timedelta(milliseconds=self.pick([0, 100, 100_000, 300_000]))
            if self.chance(0.2):
                name_by_sink[sink_id] = self.pick(names)
            text = self.pick([self.log_line(), self.log_line(), None, "two\nlines\r"])
            ts = now - timedelta(hours=2 * self.chance(0.03))
            rows.append(
                (
                    self.new_id(),
                    sink_id,
                    ts,
                    self.chance(0.07),
                    name_by_sink.get(sink_id),
                    text,
                )
            )
        return self.with_repeats([*rows, (self.new_id(), 998, now, True, None, None)])

    def feed_records(self):
        messages = [*WORDS, None, "two\nlines", "\r", "end\\", "é" * 64, '"\n"']
        floats = [0.1, -0.0, 1e300, 5e-324, 2e23, 7.0, 1.5, None, NAN, -INF]
        integers = [0, -1, 2**31 - 1, -(2**31), 5, 6, None]
        rows = [
            (
                self.new_id(),
                self.hot_id(9),
                *map(self.pick, (messages, integers, floats)),
            )
            for _ in range(300)
        ]
        return self.with_repeats([*rows, (self.new_id(), 77, None, None, None)])

    def copy_requests(self):
        local_paths = [
            *list(self.local)[:14],
            *LOCAL_DIRS,
            *(f"/edge/data/new/{n}" for n in range(8)),
        ]
        remote_paths = [
            *list(self.remote)[:14],
            *REMOTE_DIRS,
            *(f"/user/flow/new/{n}" for n in range(8)),
        ]

        def sample_path(paths, home_dir):
            edge_cases = [
                None,
                "",
                "/fresh/",
                paths[0] + "/below",
                paths[0] + "/",
                "/fresh",
                self.pick(paths) + "/deeper/x",
            ]
            return (
                self.pick(edge_cases)
                if self.chance(0.17)
                else self.pick(paths).removeprefix(self.pick(["", home_dir + "/"]))
            )

        rows = [
            (self.new_id(), self.hot_id(9), self.moment(), self.chance(0.6))
            + (
                sample_path(local_paths + local_paths[:1] * 9, "/edge/data"),
                sample_path(remote_paths + remote_paths[-1:] * 9, "/user/flow"),
            )
            + (self.flag(), self.pick([True, False, False, False, None]))
            for _ in range(300)
        ]
        return self.with_repeats(rows)

    def transfer_log(self):
        rows = []
        for _ in range(500):
            size = int(10 ** self.random.uniform(0, 10))
            is_upload = self.chance(0.5)
            endpoints = ["/edge/a to b", SERVER + "/c\nd"][:: 1 if is_upload else -1]
            success_message = f"{size} bytes successfully copied from {endpoints[0]} to {endpoints[1]} ."
            edge_cases = [
                None,
                "",
                "ERROR :gone",
                "error :gone",
                success_message[:-1],
                success_message + "\n",
                "0" * 15 + success_message,
                "00" + success_message,
            ]
            elapsed_ms = int(
                (10 + size / (3e4 if is_upload else 6e4))
                * self.random.lognormvariate(0, 0.2)
            )
            message = self.pick(edge_cases) if self.chance(0.2) else success_message
            rows.append(
                (
                    self.new_id(),
                    self.hot_id(9),
                    self.moment(),
                    message,
                    self.pick([elapsed_ms] * 60 + [0, -4]),
                )
            )
        return self.with_repeats(
            [
                *rows,
                (
                    self.new_id(),
                    55,
                    START_TIME,
                    "1 bytes successfully copied from a to b .",
                    0,
                ),
            ]
        )

    def file_versions(self):
        rows = []
        for hours in range(6, 72, 12):
            for _ in range(45):
                suffix = self.pick(["txt", "log", "csv", "csv", "bin", "LOG"])
                file_key = (
                    self.pick(REMOTE_DIRS),
                    f"{self.pick(FILE_STEMS[::2])}.{suffix}",
                )
                mtime_ms = self.pick(
                    [0, 1, hours, hours, hours + 1, hours + 1, hours + 13]
                )
                content = (
                    None
                    if self.chance(0.15)
                    else self.text(self.log_line).encode() + b"\xe2\x82"
                )
                if content and suffix == "csv":
                    content = self.text(lambda: ",".join(self.person())).encode()
                rows.append(
                    (
                        self.new_id(),
                        START_TIME + timedelta(hours=hours),
                        *file_key,
                        mtime_ms,
                        content,
                    )
                )
        return self.with_repeats(rows)


def write_recording(output_dir, seed=1, is_empty=False):
    """Write each table to ``output_dir`` as a Parquet file, with rows in random order."""
    generator = RecordingGenerator(seed)
    for table_name, schema_ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        rows = [] if is_empty else getattr(generator, table_name)()
        generator.random.shuffle(rows)
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{table_name}.parquet"
        )
    return str(output_dir)
