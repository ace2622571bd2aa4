"""Raw test tables focused on edge cases: boundary values, ties, nulls and malformed text.

All names, addresses, passwords and corrupted lines are synthetic test data.
"""

import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

from pyspark.sql import SparkSession

from tests.support import NOW
from tidemill.sources.datasets import SCHEMAS
from tidemill.sources.formats import from_rows

ONE_MICROSECOND = timedelta(microseconds=1)
EDGE_CASE_TEXTS = [
    "",
    " ",
    ' a "b", c\\ ',
    "two\r\nlines\n",
    "Жук 🐞",
    "\\N",
    "x" * 40_000,
]


def days_ago(days: float) -> datetime:
    return NOW - timedelta(days=days)


def _user_events() -> list[tuple]:
    def make_event(
        event_id,
        user_id,
        event_time,
        registered_at=days_ago(100),
        event_type="view",
        points=1,
    ):
        user_info = registered_at and {"registration_date": registered_at}
        return (
            event_id,
            user_id,
            event_type,
            points,
            event_time,
            user_info,
            "",
            event_time,
        )

    return [
        *(
            make_event(n, user_id, days_ago(20))
            for n, user_id in enumerate([0, -1, 63, 64, 2**63 - 1, -(2**63)])
        ),
        *[make_event(10, 1, days_ago(14), event_type="", points=2**32 - 1)] * 2,
        make_event(10, 2, days_ago(14) - ONE_MICROSECOND, event_type="View"),
        make_event(11, 3, days_ago(20), registered_at=days_ago(30)),
        make_event(12, 4, days_ago(20), registered_at=days_ago(30) - ONE_MICROSECOND),
        make_event(14, 5, days_ago(40)),
        make_event(13, 5, days_ago(40), registered_at=None),
        make_event(15, 6, days_ago(40), registered_at=None),
        make_event(15, 6, days_ago(40)),
        make_event(16, 5, days_ago(33)),
        make_event(17, 6, days_ago(32)),
        make_event(18, 7, days_ago(30)),
        make_event(19, 7, days_ago(30) + ONE_MICROSECOND),
        make_event(20, 8, days_ago(180) + timedelta(hours=11)),
        make_event(21, 8, days_ago(179.5)),
        make_event(22, 9, days_ago(-3)),
        make_event(23, 9, datetime(2025, 6, 10)),
    ]


def _app_users() -> list[tuple]:
    return [
        (1, "Ada", "ada@corp.test", "admin", datetime(2025, 1, 1)),
        (2, None, "BO@CORP.TEST", None, datetime(2025, 1, 1) - ONE_MICROSECOND),
        (3, "", "taken@corp.test", None, None),
        (-4, "Di", "taken@corp.test", "Admin", NOW + ONE_MICROSECOND),
        (2**62, "Ed", None, "", NOW),
        *(
            (10 + n, text, "x@corp.test ", text, NOW)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
    ]


def _user_writes() -> list[tuple]:
    midnight = datetime(2025, 6, 14)
    statements = [
        ("update", 1, ["email"], "ignored", None, None, midnight),
        ("update", 1, ["email", "email"], None, "", None, midnight),
        (
            "update",
            1,
            ["email"],
            None,
            "early@corp.test",
            None,
            midnight - ONE_MICROSECOND,
        ),
        ("update", 2, ["full_name", "user_role"], None, None, "", days_ago(0.5)),
        (
            "update",
            2,
            ["user_role", None, "other"],
            None,
            None,
            None,
            days_ago(0.5) - ONE_MICROSECOND,
        ),
        ("update", 3, [], "a", "b", "c", days_ago(1)),
        ("update", None, ["email"], None, "nobody", None, days_ago(1)),
        ("update", 2**62 + 1, ["email"], None, "too early", None, NOW),
        ("delete", -4, ["email"], None, None, None, days_ago(1)),
        ("insert", 1, [], "Second", None, "reader", days_ago(1)),
        ("insert", None, [], "Third", None, None, days_ago(1)),
        ("insert", None, [], "First", "", None, days_ago(2)),
        *(
            (
                "update",
                -4,
                ["full_name"],
                text,
                None,
                None,
                days_ago(1) + ONE_MICROSECOND,
            )
            for text in EDGE_CASE_TEXTS
        ),
    ]
    return [(n, *statement, " app ") for n, statement in enumerate(statements)]


def _user_logins() -> list[tuple]:
    logins = [
        *[("ada", "login", days_ago(9) - ONE_MICROSECOND, False)] * 2,
        ("ada", "login", NOW, True),
        ("Ada ", "Login", NOW, None),
        (None, "login", None, False),
        ("old", None, datetime(1969, 12, 31, 23, 59, 59, 500_000), False),
        *((text, "login", datetime(2025, 6, 10), False) for text in EDGE_CASE_TEXTS),
    ]
    return [(2**40 - n, *login) for n, login in enumerate(logins)]


_INVALID_JSON_OBJECTS = [
    None,
    "",
    "ping",
    "null",
    "7",
    "[{}]",
    '{"op": "u"',
    '{"op": "u"} x',
    "{'op': 'u'}",
]


def _build_messages(payloads: list, arrival_interval: timedelta) -> list[tuple]:
    serialized = [
        json.dumps(p) if isinstance(p, dict) else p
        for p in [*payloads, "{}", *_INVALID_JSON_OBJECTS]
    ]
    # Offsets have large gaps, and arrival times do not follow offset order.
    return [
        (
            partition,
            n * 5_000,
            NOW - arrival_interval * (len(serialized) - n + n % 3),
            payload,
        )
        for partition, step in ((0, 1), (2**40, 2))
        for n, payload in enumerate(serialized[::step])
    ]


def _receipt_messages() -> list[tuple]:
    def make_receipt(check_id, store_name, timestamp, *items):
        line_items = [
            {"category": None if price is None else "food", "item_name": name}
            | {"price": price, "quantity": quantity}
            for name, price, quantity in items
        ]
        return {
            "check_id": check_id,
            "store_name": store_name,
            "timestamp": timestamp,
            "items": line_items,
        }

    return _build_messages(
        [
            make_receipt(
                "a", "North", "2025-06-17T11:50:00", ("tea", 0.1, 1), ("jam", 0.2, 1)
            ),
            make_receipt(
                "limit", "East", "2025-06-17T11:50:09.999999", *[("pin", 0.1, 100)] * 50
            ),
            make_receipt("b", "Mall", "2025-06-17T14:50:01+03:00", ("tea", 0.3, 1)),
            make_receipt(
                "c", None, "2025-06-17T11:50:10Z", ("tv", 600.01, 1), ("tv", 100.0, -1)
            ),
            make_receipt(
                None,
                "North",
                "2025-06-17T11:50:10",
                (None, None, 2),
                ("tea", 1.5, None),
            ),
            make_receipt("d", "West", "clock not set", ("tv", 300.0, 2)),
            make_receipt("e", "West", "2025-02-30T10:00:00", ("tea", 1.0, 0)),
            make_receipt(
                "f",
                "West",
                "2025-06-17T11:50:29.5",
                *((f"n{n}", 1.0, 1) for n in range(12)),
            ),
            make_receipt(
                "h", "West", "2025-06-17T1:50:00", ("tv", 600.0, 1), ("tv", 1.0, 1.5)
            ),
            make_receipt("g", "West", "2025-06-17T11:59:00"),
            {"store_id": "not a number", "items": [{"price": 2, "quantity": 2}, {}]},
        ],
        timedelta(seconds=50),
    )


def _topic_messages() -> list[tuple]:
    def make_cdc_event(op, lsn, row_id, name=None, created_at=None):
        row = {"id": row_id, "name": name, "created_at": created_at}
        return {
            "op": op,
            "source": {"lsn": lsn},
            "before" if op == "d" else "after": row,
        }

    def make_end_marker(table, import_date, row_count):
        return {
            "type": "import_end",
            "table": table,
            "import_date": import_date,
            "row_count": row_count,
        }

    topics = {
        "logins": [
            {"user": 'a"\\я', "event": "login", "timestamp": 1750000000.000001},
            {"user": None, "timestamp": 1750000000},
            {"event": "", "timestamp": 1.75e9},
        ],
        "row_changes": [
            make_cdc_event("d", 5, 1),
            make_cdc_event("u", 4, 1, "stale", 1_750_000_000_999_999),
            make_cdc_event("c", None, 2, "O'Neil", "2025-06-01T10:00:00.5"),
            make_cdc_event("r", 1, 2, "snapshot", "1750000000000000"),
            make_cdc_event("u", 7, 3, "first", -1),
            make_cdc_event("u", 7, 3, None, 1.5),
            make_cdc_event("c", 8, None, "no id", "2025-06-01T10:00:00Z"),
            make_cdc_event("U", 9, 3, "wrong case"),
            {"op": "u", "after": None},
        ],
        "sales_imports": [
            make_end_marker("shop.empty", "2025-06-17", 0),
            {"id": 1, "product": "tea", "amount": 2, "type": "sale"},
            {"id": 1, "product": "import_end"},
            "cut {",
            make_end_marker("shop.late", "2025-6-17", 2),
            make_end_marker(None, "2025-02-30", None),
            '{"type": "\\u0069mport_end", "table": "shop.escaped"}',
            {"id": 3},
        ],
    }
    return [
        (topic, *message)
        for topic, payloads in topics.items()
        for message in _build_messages(payloads, timedelta(days=1))
    ]


def _form_submissions() -> list[tuple]:
    valid_form = {
        "name": "Ada",
        "born": "1990-1-2",
        "balance": "0",
        "email": "a@b.c",
        "country": "USA",
    }
    variants = {
        "name": [None, " \t", " Ada\n"],
        "born": [
            None,
            " 1990-01-02",
            "1990-01-02\n",
            "2023-02-29",
            "2025-06-17",
            "2025-06-18",
        ],
        "balance": [
            None,
            "nan",
            "inf",
            "1e999",
            "1d",
            "1,5",
            "-0",
            "-.01",
            "\t+2.5e3 ",
            "5.",
        ],
        "email": [
            None,
            "a@b",
            "@b.c",
            "a@.c",
            "a@b.",
            "a@b@c.d",
            "A@b.c",
            " taken@corp.test\t",
        ],
        "country": [None, "usa", "India ", "India"],
    }
    forms = [
        valid_form | {field: value}
        for field, values in variants.items()
        for value in values
    ]
    return [
        (-n, NOW - ONE_MICROSECOND * (n % 2), *form.values())
        for n, form in enumerate(forms)
    ]


def _retail_transactions() -> list[tuple]:
    sales = [
        ("Toys", "Kite", "2.5", "2", "5"),
        ("Toys", "Ball", " 2.50 ", "1", "0.1"),
        ("Toys", " NA ", "25e-1", "1", "0.2"),
        ("Toys", None, None, "2", "5"),
        ("Toys", "Doll", None, "2", "2.01"),
        ("Toys", None, "1.01", "1", "0.3"),
        ("Toys", "Yoyo", "0.2", None, "0.3"),
        ("Toys", "Yoyo", "0.2", "", "-0.3"),
        ("Toys", "Free", "0", None, "1"),
        ("Toys", None, "-0.0", "1", "0"),
        ("Toys", "None ", None, "0", "1"),
        ("Toys", "Odd", "NaN", None, "1"),
        ("Toys", None, " NaN ", "1", None),
        ("Toys", "Odd", "2,5", "nan", "NaN"),
        ("null", "Lost", "3", "1", "3"),
        (None, None, "3", "1", "3"),
        *((text, text, "1", "1", "1") for text in EDGE_CASE_TEXTS),
    ]
    dates = ["2024-02-29", "2023-02-29", "2025-6-1", " 2025-06-01", "2025-06-01", None]
    flags = [" T ", "no", "1", "maybe", None]
    return [
        (
            f"T{n // 2}",
            [None, "a", "b", "B"][n % 4],
            *sale,
            "Cash",
            ["Web", "none"][n % 2],
        )
        + (dates[n % 6], flags[n % 5])
        for n, sale in enumerate(sales)
    ] + [(None,) * 11]


def _activity_log() -> list[tuple]:
    return [
        *[("e1", 1, "s", "05-JUN-2025 23:59", "purchase", 1.005)] * 2,
        (None, 1, "s", "06-jun-2025 00:00", "purchase", nan),
        ("e2", 2, "s", "31-Feb-2025 10:00", "purchase", inf),
        ("e3", 2, "S ", "5-Jun-2025 10:00", "Purchase", 9.0),
        ("e4", None, None, "05-Jun-2025 24:00", "purchase", None),
        ("e5", None, None, "05-Jun-2025 10:00", None, None),
    ]


def _device_activity() -> list[tuple]:
    day = date(2025, 6, 1)
    return [
        *[
            (
                1,
                day,
                [("mobile", 2), ("tablet", None), ("tv", 9)],
                ["/b", None, "/a"],
                3.51,
            )
        ]
        * 2,
        (1, day, [("Mobile", 5), ("desktop", 1)], ["/a", "/B", "/я"], 3.5),
        (2, None, [("tablet", 3)], [], nan),
        (None, day, None, None, 5.0),
    ]


def _titles() -> list[tuple]:
    return [
        ("Twin", "tv", "Drama", 2020, "c1", 8.0, 301, None),
        ("Twin", "movie", "Drama", 2020, "c1", 8.0, 301, ""),
        ("Twin", "movie", "Drama", 2020, "c1", nan, 301, "DE"),
        ("Gone", "movie", None, 2020, "c2", 9.0, 900, "DE"),
        ("Gone", "movie", "Drama", 2020, "c2", 9.0, 800, "DE"),
        (None, "tv", "Drama, Drama, , Spy,Noir", 2020, None, 7.01, 300, "DE, FR"),
        (None, "tv", "", None, None, 1.005, 9_999, None),
        ("Edge", "short", "Spy", 2015, "c3", 7.0, 10_000, None),
        *((text, None, "Spy", 2010, text, 5.0, None, text) for text in EDGE_CASE_TEXTS),
    ]


def _file_lines() -> list[tuple]:
    def make_character_lines(*records):
        keys = ("name", "species", "year_born", "height", "weight")
        return [json.dumps(dict(zip(keys, record, strict=True))) for record in records]

    csv_header = "timestamp,value,category"
    log_timestamp = "- - [10/Jun/2025:12:00:01 +0000]"
    beer_json = '{"name": "Velmora Amber", "type": "beer", "price": 1, "country": "Chile", "tags": []}'
    wine_json = '{"type": "wine", "available": false, "rating": {"sommelier": 4.51, "users": [5, 1]}}'
    invalid_json_lines = [text for text in _INVALID_JSON_OBJECTS if text is not None]
    files = {
        "sensors/a.txt": [
            *(
                "t|N1|26.0|11|ERROR|F1",
                "t| N1| 26.01 |1e2||NULL|extra",
                "t|N2|NaN|NULL|OK|",
            ),
            *(
                "",
                "t|N1|1|2|OK",
                "t|N1||2|OK|NULL",
                "t|N1|1|null|OK|NULL",
                "t|N1|inf|2|OK|F1",
            ),
        ],
        "access/a.log": [
            f' 192.0.2.1 {log_timestamp}\t"GET /a?b=1 HTTP/1.1" 200 4294967297 "extra"',
            f'192.0.2.1 {log_timestamp} "GET /a b HTTP/1.1" 200 5',
            f'192.0.2.2 {log_timestamp} "" "" "" 204 99999999999999999999',
            f'192.0.2.2 {log_timestamp} " get " 200 +5',
            f'192.0.2.3 {log_timestamp} "GET / HTTP/1.1" 200',
        ],
        "passwords/a.txt": [
            " abc\t",
            "",
            " ",
            "١٢٣",
            "12²",
            "пароль",
            "🐞🐞",
            "a",
            "ab c",
            "123456",
        ],
        "dictionary/a.txt": [
            "",
            "я",
            "шалаш",
            "Шалаш",
            "шалаш ",
            "ёж",
            "Ёж",
            "ёж",
            "🐞я🐞",
        ],
        "posts/a.csv": [
            *(
                "Post_id,Post_Type,comments,likes",
                "1,Clip,0,1",
                " +2 ,Clip, 0,0,x",
                "2,,0,0",
            ),
            *(
                "2,Clip,1,0",
                "9223372036854775807,Clip,2,0",
                "3,Clip,1.0,1",
                "4,Clip,1",
                "",
            ),
        ],
        "incoming/a b+100%#[я].csv": [
            *("", csv_header, 'a "b", 100.5 , c '),
            *(",1e3", "t,100,A", "t,NaN,", "t"),
        ],
        "incoming/drop_000000.csv": [csv_header],
        "incoming/blank.csv": ["", ""],
        "incoming/again.csv": [csv_header, "t,200,A", csv_header],
        "incoming/late header.csv": ["t,200,A", csv_header],
        "incoming/wide.csv": [csv_header, "t,200,A,"],
        "incoming/word.csv": [csv_header, "t,200,A", "t,inf,A"],
        "incoming/UPPER.CSV": [csv_header, "t,200,A"],
        "financials/a.csv": [
            "1999, Sales  (HOME: thous.) ,ВЫПЛАТЫ (млн.ед),_a_._b-c,,x,Net profit",
            *(
                "2001,0.1,0.905,,,,0.3",
                "2000,1,NaN,,,,0.1",
                " 2001 ,1,1,,,,0.5",
                "2003.0,1,1",
            ),
            *(
                "2005,1,1,,,,1000",
                "2006,1,1,,,,5000",
                "2007,1,1,,,,-NaN",
                "2008,1,1,,,,0",
                "",
                "*",
            ),
        ],
        "financials/only header.csv": ["Year,Sales"],
        "products/a.json": [
            "[",
            beer_json + ",",
            wine_json,
            ",{}, {",
            '"name": "] [{"}]',
            "",
        ],
        "products/b.json": [
            f'[{beer_json}, {{"type": "wine", "rating": {{"sommelier": 4.5}}}}]'
        ],
        "products/c.json": ['[{"type": "beer"}]'],
        "products/cut.json": ["[", beer_json + ","],
        "products/empty.json": ["[]"],
        "products/mixed.json": [f"[{beer_json}, null]"],
        "products/object.json": [beer_json],
        "products/trailing.json": [f"[{beer_json}]", "x"],
        "characters/a.jsonl": make_character_lines(
            ("A", "Elf", None, 1.6, 40), ("B", "Elf", -5, 0, 50)
        ),
        "characters/b.jsonl": invalid_json_lines
        + make_character_lines(
            ("A", "Elf", None, 1, 1),
            (None, None, -5, 2, 62.5),
            ("C", "elf", 9, None, 1),
        ),
        "species/a.jsonl": [
            *['{"name": "Elf", "classification": "Fey", "average_height": 1.1}'] * 2,
            '{"name": "Elf", "classification": "Fey", "average_height": 1.2}',
            '{"name": "Imp", "classification": "Fey"}',
            "{}",
        ],
        "organizations/a.jsonl": [
            '{"name": "Lantern Circle", "leader": "A", "members": "A, B,C,  D, "}',
            '{"name": "Cinder Circle", "leader": ""}',
            '{"name": "cinder circle", "leader": "E"}',
        ],
    }
    # Line numbers define the order but are not contiguous.
    return [
        (*path.split("/"), 3 * n + 2, line)
        for path, lines in files.items()
        for n, line in enumerate(lines)
    ]


def _tables() -> dict[str, list[tuple]]:
    props = [
        '{ "k" : -5 }',
        '{"K": 1}',
        '{"k": "1"}',
        '{"k": 1.0}',
        '{"k": 2147483648}',
        '{"k": 1',
    ]
    return {
        "activity_log": _activity_log(),
        "app_users": _app_users(),
        "device_activity": _device_activity(),
        "events": [
            (1, text) for text in [*props, '{"a": {"k": 1}}', *_INVALID_JSON_OBJECTS]
        ],
        "file_lines": _file_lines(),
        "form_submissions": _form_submissions(),
        "orders": [(1, 1, 0.1, NOW), (2, 1, 0.2, NOW), (3, None, None, None)],
        "receipt_messages": _receipt_messages(),
        "retail_transactions": _retail_transactions(),
        "titles": _titles(),
        "topic_messages": _topic_messages(),
        "user_events": _user_events(),
        "user_logins": _user_logins(),
        "user_writes": _user_writes(),
    }


def write_awkward_tables(
    spark: SparkSession,
    output_dir: Path,
    table_names: Sequence[str] = (),
    *,
    empty: bool = False,
) -> Path:
    """Write the named raw tables (default: all) as Parquet, with no rows if ``empty`` is set."""
    message_schema = (
        "partition_id bigint, msg_offset bigint, arrived_at timestamp, payload string"
    )
    schemas = SCHEMAS | {
        "receipt_messages": message_schema,
        "topic_messages": f"topic string, {message_schema}",
    }
    tables = _tables()
    for name in table_names or tables:
        schema = schemas[name].replace("timestamp", "timestamp_ntz")
        df = from_rows(spark, [] if empty else tables[name], schema)
        df.repartition(2).write.parquet(str(output_dir / f"{name}.parquet"))
    return output_dir
