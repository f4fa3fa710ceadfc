"""Generate a small data lake made up mostly of edge cases.

All data is synthetic, and the files are deliberately corrupted. Values are sampled from short
lists so that ties, nulls, duplicates and boundary timestamps occur frequently.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support.builders import book_entry, condition, source_file, write_lake
from tests.support.by_hand import flat_record

TEXTS = [
    "",
    " ",
    "fever",
    "Fever",
    "fever ",
    "a, b",
    'say "a"',
    "x\\y",
    "one\ntwo",
    "r\r\nn",
    "é",
]
TEXTS += [
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH TILDE}",
    "\N{FACE WITH THERMOMETER}",
]
VERSIONS = [
    "10",
    "11",
    " 10 ",
    "10.9",
    "10,1",
    "-3.",
    "+7",
    ".5",
    "1e1",
    "",
    "2147483648",
    "1\n",
]
BOOKS = ["Atlas", "Atlas, new", "a,b", "", ", lead"]
CODES = ["", " L1 ", "l2", "nowhere", "L3\t"]
TIME_SUFFIXES = [
    "",
    "T02:30:00Z",
    "T23:59:59.5-03:00",
    "T00:10:00.123456+05:30",
    " 10:00:00",
]
TIME_SUFFIXES += [
    "T24:00:00Z",
    "T02:30:01Z",
    "T02:30:02.1234567Z",
    "T02:30:00Z\n",
    "T02:30:00-00:30",
]
INVALID_DATES = [
    "",
    "05/03/2024",
    "1709632800000",
    "2024-02-30",
    "2024-13-01",
    " 2024-03-05",
    "24-03-05",
]
INVALID_DATES += ["2024-03-0510:00", "0000-03-01"]
DAYS = [
    date(2024, 3, 31),
    date(2024, 3, 10),
    date(2024, 3, 1),
    date(2023, 3, 9),
    date(1970, 1, 1),
]
TIMES = [
    datetime(2024, 4, 20),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 1, 1, 25),
]
TIMES += [
    datetime(2024, 1, 1),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 4, 30, 23, 30),
]
TENANTS = [33, 33, 33, 1, 2, 3, 4, 99, None]

SCHEMA_MISMATCHES = [
    {"tenantId": "33"},
    {"tenantId": 33.0},
    {"tenantId": 2**63},
    {"event": []},
]
SCHEMA_MISMATCHES += [
    {"event": {"severity": ""}},
    {"event": {"complaints": [7, "x"], "diagnosis": {"a": 1}}},
]
EXTRA_FIELDS = [
    {"channel": "web"},
    {"Channel": 1.5},
    {"channel": None},
    {"origin": {"unit": [[1], 2]}},
]
EXTRA_FIELDS += [
    {"eventid": True},
    {"severity_id": 1},
    {"odd name.${x}'": {}},
    {"eventId": 42},
]
EXTRA_FIELDS += [
    {"eventTypeName": {"kind": ["a"]}},
    {"unset": None},
    {"eventId": False},
]
JUNK_CONTENTS = [
    "",
    " \r\n",
    "[]",
    "[ ] x",
    "null",
    "7",
    '"text"',
    "{'a': 1}",
    '{"a": NaN}',
    "<html>",
]
JUNK_CONTENTS += [
    "[{}",
    "[{},]",
    "[{}, null]",
    "[[{}]]",
    '"cut',
    "-",
    "{} {}",
    "{},{}",
    "[{}]}",
]
JUNK_CONTENTS += ["[{}],[{}]", "[,]"]
JUNK_CONTENTS += [
    '{"eventId": 1e1, "updatedAt": -0, "eventTypeName" : 10.50}',
    '1 [2, {}] "a" {} [] {}',
]


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.12 else value

    def some(self, factory):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.choice([0, 1, 1, 2, 3, 6]))]
        )

    def named(self) -> dict:
        return {
            "id": self.maybe(self.randint(1, 5)),
            "name": self.maybe(self.choice(TEXTS)),
        }

    def quoted(self) -> dict:
        element = condition(
            min(self.randrange(25), self.randrange(25)),
            book=self.maybe(self.choice(BOOKS)),
            version=self.maybe(self.choice(VERSIONS)),
        )
        for level in ("chapter", "block", "leaf"):
            for field, dirty_values in (("code", CODES), ("title", TEXTS)):
                if self.random() < 0.15:
                    element[level][field] = self.choice([None, *dirty_values])
            element[level] = self.maybe(element[level])
        return element

    def updated(self) -> str | None:
        if self.random() < 0.1:
            return self.maybe(self.choice(INVALID_DATES))
        day = self.choice(
            [self.choice(DAYS), date(2023, 12, 20) + timedelta(self.randrange(130))]
        )
        date_str = self.choice(
            [str(day), str(day), f"{day.year}-{day.month}-{day.day}"]
        )
        return date_str + self.choice(TIME_SUFFIXES)

    def time(self) -> datetime:
        base = self.choice(
            [*TIMES, datetime(2023, 12, 1) + timedelta(self.randrange(170))]
        )
        return base + timedelta(
            minutes=self.choice([0, 0, -1, 30, 60, 48 * 60, 49 * 60 + 1])
        )

    def document(self) -> dict:
        event = {
            "recordAppointmentType": self.maybe(self.named()),
            "resolution": self.choice([None, self.named()]),
            "severity": self.maybe(self.named()),
            "complaints": self.some(self.named),
            "diagnosis": self.some(self.quoted),
            "diagnosticHypothesis": self.some(self.quoted),
        }
        regular_id = f"e{self.randrange(300)}"
        return {
            "eventId": self.choice(
                [self.choice([None, "", " ", "E1"]), "stuck", *[regular_id] * 4]
            ),
            "tenantId": self.choice(TENANTS),
            "updatedAt": self.updated(),
            "eventTypeName": self.maybe(self.choice(TEXTS)),
            "event": self.maybe(event),
        }

    def content(self) -> str:
        def generate_json() -> str:
            documents = [self.document() for _ in range(self.choice([1, 1, 2, 5]))]
            for doc in documents:
                doc |= self.choice([{}, {}, self.choice(EXTRA_FIELDS)])
                doc |= self.choice(SCHEMA_MISMATCHES) if self.random() < 0.06 else {}
            payload = documents[0] if len(documents) == 1 else documents
            json_options = {
                "indent": self.choice([None, 2]),
                "ensure_ascii": self.random() < 0.5,
            }
            return json.dumps(payload, **json_options).replace(
                "\n", self.choice(["\n", "\r\n"])
            )

        text = generate_json()
        truncated = text[: self.randrange(len(text))]
        junk = self.choice(JUNK_CONTENTS)
        return self.choice(
            [
                text,
                text,
                text,
                f"\n {text}\n",
                truncated,
                text + generate_json(),
                text + junk,
            ]
        )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    documents = [generator.document() for _ in range(900)]
    documents += generator.choices(documents, k=60)
    delivery_ids = generator.sample(range(-50, 5000), len(documents))
    deliveries = [
        {"delivery_id": delivery_id, "landed_at": generator.time(), **doc}
        for delivery_id, doc in zip(delivery_ids, documents)
    ]
    deliveries += generator.choices(deliveries, k=80)
    generator.shuffle(deliveries)

    stored_records = [flat_record(generator.document()) for _ in range(250)]
    stored_records += [
        flat_record(doc | {"event": generator.document()["event"]})
        for doc in generator.choices(documents[:60], k=100)
    ]
    contents = [*JUNK_CONTENTS, *(generator.content() for _ in range(160))]
    contents += contents[::40] * 2
    folders = ["", "a/b/c/d/", "dt=1/", "by hand/", "50%+[x]/"]
    paths = (
        f"{generator.choice(folders)}f{index}{generator.choice(['.json', '.JSON', '', '.gz'])}"
        for index in range(len(contents))
    )
    # Code replacements: a long chain, a path into a cycle, a self-loop and a dangling reference.
    successors = {number: f"L{number - 1}" for number in range(4, 13)}
    successors |= {13: "L14", 14: "L15", 15: "L14", 16: "L16", 17: "L18", 18: "gone"}
    closure_dates = {
        1: date(2024, 6, 15),
        2: date(2024, 6, 16),
        3: None,
        4: None,
        33: None,
    }
    slugs = {1: "north", 2: "são + paulo", 3: "../up: 100%", 4: "", 33: "main"}
    return {
        "timeline_events": deliveries,
        "timeline_files": [
            source_file(*file, generator.time()) for file in zip(paths, contents)
        ],
        "stored_records": stored_records + generator.choices(stored_records, k=150),
        "tenants": [
            {"tenantId": tenant, "slug": slugs[tenant], "closed_on": closed_on}
            for tenant, closed_on in closure_dates.items()
        ],
        "code_book": [
            *(
                book_entry(number, replaced_by=successors.get(number))
                for number in range(22)
            ),
            book_entry(30, block_code="B1", block_title="another title"),
        ],
        "report_requests": [
            {
                "request_id": request_id,
                "tenantId": generator.choice(TENANTS),
                "ano": generator.choice([None, 2023, 2024, 2024]),
                "mes": generator.choice([None, 0, 1, 2, 3, 3, 3, 4, 13, 103]),
                "requested_at": generator.time(),
            }
            for request_id in range(70)
        ],
    }


def write_edge_case_lake(folder: Path, seed: int = 0) -> str:
    return write_lake(folder, **generate_edge_case_tables(seed))
