"""A small synthetic test archive in which nearly every row is an edge case."""

import math

from tests.helpers import at, make_descriptor_text


def _make_column_spec(type_name: str, key: bool = False, trim: bool = True) -> dict:
    return {"_type": type_name, "nullable": not key, "trim": trim, "primaryKey": key}


def _add_ids_and_timestamps(texts: list[str]) -> list[tuple]:
    return [(2**33 + n, at(n * 37 % 5), text) for n, text in enumerate(texts)]


_EMPLOYEE_DESCRIPTOR = make_descriptor_text(
    id=_make_column_spec("integer", key=True),
    salary=_make_column_spec("double"),
    dob=_make_column_spec("date"),
    department=_make_column_spec("string"),
)
_SHIFT_DESCRIPTOR = make_descriptor_text(
    employee_id=_make_column_spec("integer", key=True),
    work_day=_make_column_spec("date", key=True),
    hours_worked=_make_column_spec("double"),
    off_site=_make_column_spec("bool", trim=False),
    remark=_make_column_spec("string", trim=False),
)
_CSV_LINES = [
    ("employee", '1,10.5,2000.02.29,"a, b"'),
    ("employee", '1,10.5,2000.02.29,"a, b"'),
    ("employee", ' 1 , 2e1 ,2001.02.29,""'),
    ("employee", "+1,null"),
    ("employee", "2147483648,NaN,2020.1.5, x ,surplus"),
    ("employee", "id,salary,dob,department"),
    ("employee", "  "),
    ("employee", ",,,"),
    ("shift", '1,2025.01.02, 7.5,TRUE,"null"'),
    ("shift", "1,2025.01.02,,true , "),
    ("shift", ""),
    ("rates", "1"),
    ("rates", "1"),
    ("a/../b c", "x"),
    ("", "7"),
]
_MALFORMED_JSON = [
    "",
    "  ",
    "plain text",
    '{"key3":{"cut":"x"},"price":"USD 11.5"',
    "[]",
    "{} {}",
]
_POSTINGS = [
    (1, 7, 1, "14-1-2025", 3, 7.35, ["b", None, "a"], at(0)),
    (2, 71, 2, "4-1-2025", 0, math.nan, [], at(0)),
    (3, 7, 5, "", -2, 6e-19, ["a", "", "B"], at(0)),
    (4, None, None, None, None, None, None, at(1)),
    (5, None, None, " x", 70_000, -0.0, [None], at(90)),
    (6, 8, 99, None, 1, math.inf, None, at(67.1)),
    (7, 7, 6, "14-1-2025", None, -2.82879384806159e17, ["𝔷", "～"], at(120)),
    (8, 9, 4, "é", 3, 1e20, ["a"], at(120)),
]
_REPORTS = [
    (1, "a", at(0), 5, '[{"version":"6.1","count":3},{"version":"6.1","count":-1},{}]'),
    (2, "a", at(0), None, '[{"version":"7.0","count":1},{"ver'),
    (3, None, at(1), 1, '{"version":"7","count":18446744073709551616,"x":1}'),
    (
        4,
        "A",
        at(2),
        2,
        '[\n{"version":null,"count":2}, {"version":"06.1","count":"4"}]',
    ),
    (5, "b", at(3), 0, "[]"),
    (6, "c", at(3), 0, None),
    (8, "a", at(4), 0, " [ ] "),
    (9, "d", at(160), 0, '[{"version":"","count":null},{"version":7.5,"count":1}]'),
    (7, "d", at(3), 0, '[{"version":"","count":1.5},{"version":"9.β","count":0}]'),
]

EDGE_CASE_TABLES = {
    "schema_files": [
        ("employee", "descriptor", _EMPLOYEE_DESCRIPTOR),
        ("shift", "descriptor", _SHIFT_DESCRIPTOR),
        (
            "rates",
            "descriptor",
            make_descriptor_text(amount=_make_column_spec("money", key=True)),
        ),
        (
            "a/../b c",
            "descriptor",
            make_descriptor_text(**{"odd.name": _make_column_spec("string")}),
        ),
        ("", "descriptor", make_descriptor_text(n=_make_column_spec("integer"))),
        (
            "device_feed",
            "sample",
            '{"key1":0,"key2":0,"key3":{"model":0,"lot":0,"reading":0}}',
        ),
        (
            "orders",
            "ddl",
            "id int,  geo_lat decimal(18, 14),Geo_Lat string, id int, _ int",
        ),
        ("Orders", "ddl", "id int, geo_lat int, Geo_Lat int, _ int"),
        ("stock", "ddl", "id int, shelf string"),
    ],
    "csv_lines": [
        (n, name, "f.csv", at(n % 3), line) for n, (name, line) in enumerate(_CSV_LINES)
    ],
    "json_lines": _add_ids_and_timestamps(
        [
            '{"key1":"d","key2":"s","key3":{"lot":"","Lot":"x","a.b":null,"line_id":1}}',
            '{"key1":"d","key2":"s","key3":{"lot":"","Lot":"x","a.b":null,"line_id":1}}',
            ' {"key3":{"reading":{"~/":[[],{},2.5]},"gr\\u00f6\\u00dfe":true},"key2":7} ',
            '{"key2":null,"key3":"{\\"lot\\":1}","trace":1}',
            '{"key3":{}}',
            "{}",
            *_MALFORMED_JSON,
        ]
    ),
    "person_lines": _add_ids_and_timestamps(
        [
            '{"name":"A","phone":"1","price":"USD 10.5 USD 12/50 USD 1,234,567.89 USD 5.00"}',
            '{"name":"A","phone":1,"price":"","address":{"number":2,"postcode":3,"geo":{"x":1}}}',
            '{"boss":{"name":null,"phone":"9"},"name":"B","phone":"","address":{"postcode":"3"}}',
            '{"name":null,"price":["USD 99.9"],"address":{"name":[1]},"rating":1}',
            '{"name":"C","Name":"c","phone":"2","address":"Elm","rating":1.5}',
            "{}",
            *_MALFORMED_JSON,
        ]
    ),
    "version_reports": _REPORTS + _REPORTS[:3],
    "text_files": [
        ("in a/m1@x", at(0), "x:1:one\r\ntwo:web\n", "praise"),
        ("in a/m2@y@x@", at(0), ":::", None),
        ("b/m3 %41+", at(5), "", "praise"),
        ("b/m4@", at(5), "\n\r", ""),
        ("c@d/m5", at(67.1), "a::c::", "outage"),
    ],
    "export_headers": [
        (1, "orders", 1, at(1), "id,geo_lat,Geo_Lat,_"),
        (2, "orders", 1, at(1), "_,Geo_Lat,,geo_lat,id,id"),
        (3, "orders", 1, at(0), "ID, id,geo.lat,GEO-LAT,."),
        (4, "orders", 1, at(2), None),
        (5, "orders", 1, at(3), ""),
        (6, "orders", 2, at(3), "id,shelf"),
        (7, None, 1, at(4), "id;shelf"),
        (8, "employee", 1, at(4), "id"),
    ],
    "export_lines": [
        (1, 1, '+07,0.000000000000005,"a, b",2147483648,surplus'),
        (2, 1, "id,geo_lat,Geo_Lat,_"),
        (3, 1, "  "),
        (4, 2, '1,"",x,-9999.999999999999995,"null",5'),
        (5, 2, " 1,é\t,,1e-999999999"),
        (6, 3, "1,2,3E2,4,5"),
        (7, 3, "1,2,3E2,4,5"),
        *[(line_id, line_id - 4, "1,2") for line_id in range(8, 14)],
    ],
    "postings": _POSTINGS + _POSTINGS[:4],
    "places": [
        (1, "Top", -1, "", 0),
        (2, None, 1, "/1/", 1),
        (3, "Orphan", 99, "/99//x/1", None),
        (4, "Self", 4, None, 0),
        (5, "Loop", 6, "//", 2),
        (6, "Loop", 5, "5", 3),
        (7, "Below", 6, "5/6", 4),
        (8, "", None, "/99999999999999999999", 0),
    ],
    "product_attributes": [
        (5, 1, "later", "p"),
        (2, 1, "", "p"),
        (1, 1, None, "p"),
        (3, None, "null", None),
        (4, None, "other", None),
        (6, 250, " ", "P"),
        (7, 7, None, "q"),
    ],
    "code_rows": [
        (9, [1, None, 3, 4, 2**31 - 1], 2**31 - 1, []),
        (3, None, None, None),
        (5, [], 0, [None, 2]),
    ],
    "code_labels": [(20, ""), (10, None)],
}
