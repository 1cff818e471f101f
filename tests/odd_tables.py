"""Small test tables of edge-case rows. All data, including the malformed text, is synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INT_MAX, INT_MIN, LONG_MAX, LONG_MIN

SHARED_ACCOUNT_ID = 7
UNSAFE_FEED_NAME = "../a b+c%2F*" + "é" * 200
NEW_YEAR_2020 = 1_577_836_800
NEW_YEAR_2100 = 4_102_444_800

_RECORD_FIELDS = [
    ("employee_id", pa.int32()),
    ("department_id", pa.int32()),
    ("salary", pa.int32()),
]
_TIMESTAMP_FIELD = ("timpestamp", pa.int64())
_POSITION_FIELDS = [("file_id", pa.int64()), ("line_no", pa.int64())]
_FIELD_SPEC_TYPE = pa.struct(
    [
        ("field_name", pa.string()),
        ("field_type", pa.string()),
        ("is_required", pa.bool_()),
    ]
)

SCHEMAS = {
    "employee_salary": pa.schema([*_RECORD_FIELDS, _TIMESTAMP_FIELD]),
    "salary_deliveries": pa.schema(
        [
            *_RECORD_FIELDS,
            _TIMESTAMP_FIELD,
            ("delivery_id", pa.int64()),
            ("arrived_at", pa.timestamp("us", "UTC")),
            ("source_system", pa.string()),
            ("remark", pa.string()),
        ]
    ),
    "salary_lines": pa.schema([*_POSITION_FIELDS, ("line", pa.string())]),
    "salary_export_lines": pa.schema([*_POSITION_FIELDS, ("line", pa.string())]),
    "correction_deliveries": pa.schema(
        [*_RECORD_FIELDS, _TIMESTAMP_FIELD, ("delivery_id", pa.int64())]
    ),
    "salary_uploads": pa.schema(
        [("upload_id", pa.int64()), ("file_text", pa.string())]
    ),
    "feed_lines": pa.schema(
        [*_POSITION_FIELDS, ("feed", pa.string()), ("line", pa.string())]
    ),
    "feed_schemas": pa.schema(
        [("feed", pa.string()), ("field_list", pa.list_(_FIELD_SPEC_TYPE))]
    ),
    "lineitem": pa.schema(
        [
            ("l_orderkey", pa.int64()),
            ("l_returnflag", pa.string()),
            ("l_extendedprice", pa.float64()),
        ]
    ),
}

_EDGE_CASE_TIMESTAMPS = [
    0,
    -1,
    1,
    NEW_YEAR_2020 - 1,
    NEW_YEAR_2020,
    NEW_YEAR_2020 * 1000,
    NEW_YEAR_2100 - 1,
    NEW_YEAR_2100,
]
_EDGE_CASE_SALARIES = [0, -5, 1, 300, 900_000_000, INT_MAX, INT_MIN]

_LOADABLE_LINES = [
    "",
    "+1,02,-3,4,,",
    "-0,+0,0,0",
    f"{'0' * 5000}7,1,1,1",
    f"{INT_MAX},{INT_MIN},{INT_MAX},{LONG_MAX}",
    f"{INT_MIN},0,{INT_MIN},{LONG_MIN}",
]
_BAD_LINES = [
    "employee_id,department_id,salary,timpestamp",
    "\N{BYTE ORDER MARK}1,2,3,4",
    "   ",
    ",,,",
    "1,2,3",
    "1,2,3,",
    "1,2,3,4,5",
    "1,2,3,4,, ",
    "1,,x,4",
    ",2,3,4",
    " 1,2,3,4",
    "1,2,3,4 ",
    "1,2,3,4\x85",
    "1,2,3,4\f",
    '"1",2,3,4',
    "1,2,3.0,4",
    "1,+,3,4",
    "1,2,+-3,4",
    "1,2,٣,4",
    "1;2;3;4",
    f"1,2,{INT_MAX + 1},4",
    f"{INT_MIN - 1},2,3,4",
    f"1,2,3,{LONG_MAX + 1}",
    "1,2,3,4" * 3000,
]

_FEED_SCHEMAS = {
    "payslip": [
        ("employee_id", "int", True),
        ("full_time", "boolean", False),
        ("hours", "float", False),
        ("gross_pay", "double", False),
        ("cost_center", "string", False),
        ("remark", "string", False),
        ("payslip_id", "long", True),
    ],
    "badge": [
        ("employee_id", "int", True),
        ("token", "bytes", False),
        ("active", "boolean", True),
    ],
    "leaver": [("employee_ref", "string", False)],
    "photo": [("employee_id", "int", True), ("digest", "fixed", False)],
    "unused": [("rate", "float", False), ("flag", "boolean", True)],
    "no fields": [],
    "": [("value", "int", True)],
    UNSAFE_FEED_NAME: [
        ("file_id", "int", True),
        ("a.b `c`", "string", False),
        ("File_Id", "long", True),
    ],
}
_FEED_FILES = [
    (
        "payslip",
        [
            "1,TRUE,1.5f,1e3,héllo, pad ,9007199254740993",
            "",
            "2,,,,,,1,,",
            "2,,,,,,1,,",
        ],
    ),
    (
        "payslip",
        [
            '3,yes, .5 ,40.,"q",NULL,-1',
            "4, true,NaN,-Infinity,,,2",
            "5,1,1e39,1e400D,,,3",
        ],
    ),
    ("payslip", ["6,true,inf,1,,,1", "6,true,1,1,,,1"]),
    ("payslip", ["7,true,1,nan,,,1"]),
    ("payslip", ["8,true,1.2.3,1,,,1"]),
    ("payslip", [",true,1,1,,,1"]),
    ("payslip", ["9,true,1,1,a,b,", ",,,", " "]),
    ("payslip", [""]),
    ("badge", ["1,a1,true", "2,,TRUE", "3,é ,yes"]),
    ("badge", ["1,a1,", "1,a1,true"]),
    ("Badge", ["1,a1,true"]),
    ("leaver", ["E-1", " ", "E-2,,"]),
    ("leaver", [","]),
    ("photo", ["1,abc", "1", "x,abc"]),
    ("parking", ["1,abc", ""]),
    ("no fields", [",,", ""]),
    ("no fields", ["a"]),
    ("", ["12"]),
    (UNSAFE_FEED_NAME, ["1,x,2", "1,,2"]),
]


def edge_case_records():
    """Return a skewed salary history: a shared account has a third of the rows and one row has hundreds of duplicates."""
    rng = random.Random(1)

    def make_record(employee, default_dept, random_dept_rate):
        department = (
            rng.randrange(-1, 9) if rng.random() < random_dept_rate else default_dept
        )
        salary = (
            rng.choice(_EDGE_CASE_SALARIES)
            if rng.random() < 0.06
            else 1000 * rng.randrange(30, 60)
        )
        timestamp = (
            rng.choice(_EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.1
            else NEW_YEAR_2020 + 1_000_000 * rng.randrange(150)
        )
        return employee, department, salary, timestamp

    rows = [
        make_record(
            employee,
            default_dept=employee % 17,
            random_dept_rate=0.3 if employee % 3 == 0 and employee % 17 < 9 else 0,
        )
        for employee in range(-20, 250)
        for _ in range(rng.randrange(1, 9))
    ]
    rows += [
        make_record(SHARED_ACCOUNT_ID, default_dept=0, random_dept_rate=0.2)
        for _ in range(900)
    ]
    rows += [(8, 8, 41_000, NEW_YEAR_2020)] * 500
    rows += [
        (300, 40, -9, 5),
        (300, 40, -5, 6),
        (301, 41, 0, 0),
        (302, 42, 10, 9),
        (302, 43, 10, 9),
    ]
    rows += [
        (INT_MAX, INT_MAX, INT_MAX, LONG_MAX),
        (INT_MAX, INT_MIN, INT_MIN, LONG_MIN),
        (INT_MIN, 50, INT_MAX, 7),
    ]
    rng.shuffle(rows)
    return rows


def edge_case_deliveries():
    """Return duplicate, corrected and new records, with nulls in only some deliveries."""
    rng, rows = random.Random(2), []
    sources = [
        "hr",
        "hr",
        "hr",
        "HR ",
        " hr",
        "Löhne",
        "LÖHNE",
        "",
        "  ",
        "unknown",
        "\thr",
        None,
    ]
    for employee, department, salary, timestamp in rng.sample(edge_case_records(), 900):
        record = [
            rng.choice([employee] * 5 + [rng.randrange(400, 460)]),
            rng.choice([department] * 12 + [3]),
            rng.choice([salary, 1000 * rng.randrange(-2, 90)]),
            rng.choice([timestamp, NEW_YEAR_2020 + 86_400 * rng.randrange(90)]),
        ]
        delivery_id = rng.choice([0, 0, 0, rng.randrange(12)])
        if delivery_id > 7 and rng.random() < 0.3:
            record[delivery_id - 8] = None
        arrived_at = datetime(2020, 3, 2, tzinfo=UTC) + timedelta(
            microseconds=rng.choice([-1, 0, 1, 10**13])
        )
        rows.append(
            (
                *record,
                delivery_id,
                arrived_at,
                rng.choice(sources),
                rng.choice([None, "", "né"]),
            )
        )
    arrived_at = datetime(2020, 1, 1, tzinfo=UTC)
    rows += [(None, None, None, None, 20, arrived_at, None, None)] * 2
    rows += [
        (500, department, 10, 1, 21, arrived_at, None, None) for department in (1, 2)
    ]
    return rows


def _salary_files():
    rng = random.Random(3)
    complete_records = [
        row[:4] for row in edge_case_deliveries() if None not in row[:4]
    ]
    valid_lines = [",".join(map(str, record)) for record in complete_records]
    malformed_files = [
        rng.sample([bad_line, *rng.sample(valid_lines, 2)], 3)
        for bad_line in _BAD_LINES
    ]
    return [
        valid_lines,
        _LOADABLE_LINES,
        ["", ""],
        _BAD_LINES,
        *malformed_files,
        *([bad_line] for bad_line in _BAD_LINES[:3]),
    ]


def _number_lines(files):
    return [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files, -2)
        for line_no, line in enumerate(lines, 1)
    ]


def _uploads():
    rng = random.Random(4)
    texts = [
        "".join(line + rng.choice(["\n", "\r", "\r\n"]) for line in lines)
        for lines in _salary_files()
    ]
    return list(
        enumerate([*texts, "", "\n\r", "\r\n\n1,2,3,4", "1,2,3,4\r\r\n5,6,7,8"])
    )


def _order_lines():
    orders = [
        [("A", 1.0), ("A", 2.0)],
        [("A", 1.0), ("a", 2.0)],
        [("A", 1.0), ("A ", 2.0)],
        [("A", 1.0), (None, None)],
        [(None, -1.0), (None, -2.0)],
        [("", None)],
        [("R", math.nan), ("R", math.inf)],
    ]
    return [
        (order_key, *line) for order_key, lines in enumerate(orders) for line in lines
    ]


def write_table(path, name, rows):
    schema = SCHEMAS[name]
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_edge_case_tables(data_dir):
    tables = {
        "employee_salary": edge_case_records(),
        "salary_deliveries": edge_case_deliveries(),
        "correction_deliveries": [row[:5] for row in edge_case_deliveries()],
        "salary_lines": _number_lines(_salary_files()),
        "salary_export_lines": _number_lines(
            lines for lines in _salary_files() if set(lines).isdisjoint(_BAD_LINES)
        ),
        "salary_uploads": _uploads(),
        "feed_lines": [
            (file_id, line_no, feed, line)
            for file_id, (feed, lines) in enumerate(_FEED_FILES)
            for line_no, line in enumerate(lines, 1)
        ],
        "feed_schemas": list(_FEED_SCHEMAS.items()),
        "lineitem": _order_lines(),
    }
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_empty_tables(data_dir):
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, [])
    return str(data_dir)
