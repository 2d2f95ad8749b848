"""Builders for small test input tables. All people, locations and answers are synthetic."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pulsecard import SurveyProgram
from pulsecard.sources.schemas import INPUT_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(4,3)": pa.decimal128(4, 3),
}

# Synthetic answer values that are deliberately malformed.
EDGE_CASE_VALUES = (
    None,
    "",
    " ",
    "NULL",
    "n/a",
    "05",
    " 5",
    "5 ",
    "+5",
    "-1",
    "0",
    "7",
    "4.6",
    "4.0",
    "５",
    "5\n",
    "\t5",
    "000000005",
    "0000000005",
    "99999999999",
    "5" + " " * 499 + "x",
    "x" * 500 + "a",
    "x" * 500 + "b",
    "😀" * 501,
    "�",
    'said "fine", then\r\nleft\\',
    "#",
    '"',
    "\\N",
)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to Parquet with the named input table's schema; missing columns are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in INPUT_SCHEMAS[name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> Path:
    """Write all input tables; omitted tables are empty, except for the calendar."""
    tables = {"calendar": make_calendar(), **tables}
    for name in INPUT_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return folder


def records(name: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the leading columns of the table's schema."""
    return [dict(zip(INPUT_SCHEMAS[name], row, strict=False)) for row in rows]


def make_calendar(
    start: date = date(2017, 7, 1), end: date = date(2021, 6, 30)
) -> list[dict]:
    days = [start + timedelta(offset) for offset in range((end - start).days + 1)]
    return records(
        "calendar",
        *(
            (
                day,
                day.year + (day.month > 6),
                f"Q{(day.month + 2) // 3}",
                day.month,
                f"{day:%b}",
                day.year,
            )
            for day in days
        ),
    )


def answer(
    survey: int, question: int | None, value: str | None, **changes: object
) -> dict:
    """Build an answer row, defaulting to the main emergency department on 1 July 2019."""
    return {
        "survey_id": survey,
        "question_id": question,
        "account_key": -1,
        "patient_key": -1,
        "service_code": "ER",
        "received_date": date(2019, 7, 1),
        "discharge_date": date(2019, 6, 29),
        "value": value,
        "department_key": 378,
        "physician_key": 1,
        "loaded_at": datetime(2019, 7, 2, 1, 30),
        **changes,
    }


def make_goal(
    year: int | None,
    segment: str | None,
    domain: str | None,
    target: str | None,
    **overrides,
) -> dict:
    return {
        "service_code": "ED",
        "fiscal_year": year,
        "age_segment": segment,
        "domain": domain,
        "goal": target and Decimal(target),
        **overrides,
    }


def hand_worked() -> dict[str, list[dict]]:
    """Build five surveys around the start of fiscal 2020, small enough to verify by hand."""
    pediatric = {"discharge_date": date(2019, 6, 20), "physician_key": -1}
    other_service = {"service_code": "PD", "discharge_date": date(2019, 6, 30)}
    return {
        "responses": [
            answer(1, 326, "45", department_key=0),
            answer(1, 323, "5", department_key=0),
            answer(1, 323, "5", department_key=0),
            answer(1, 433, "2", department_key=0),
            answer(1, 999, "5", department_key=0),
            answer(2, 326, "5", **pediatric),
            answer(2, 323, "4", **pediatric),
            answer(
                3,
                323,
                None,
                received_date=date(2019, 6, 30),
                discharge_date=None,
                department_key=379,
            ),
            answer(
                4,
                323,
                "5",
                received_date=date(2019, 7, 5),
                discharge_date=date(2019, 7, 2),
            ),
            answer(5, 326, "18", **other_service),
            answer(5, 323, "3", **other_service),
        ],
        "questions": records(
            "questions", (323, "a1"), (326, "age"), (433, "n9"), (999, "z")
        ),
        "question_attrs": records(
            "question_attrs",
            (323, "Arrival", "Greeting", "ER"),
            (323, "Arrival", "Greeting", "PD"),
            (433, "Nurses", "Gave a name", "ER"),
        ),
        "physicians": records("physicians", (1, "Doctor One", "Medicine", "Acute")),
        "departments": records(
            "departments", (378, 100, "MAIN EMERGENCY DEPT"), (379, 200, "EAST")
        ),
        "locations": records(
            "locations",
            (100, "Main", None, None, "Emergency Department"),
            (200, "East", None, "Unknown", "Clinic"),
        ),
        "goals": [
            make_goal(2020, "Adult", "Arrival", "0.700"),
            make_goal(2020, "All", "Arrival", "0.720"),
            make_goal(2020, "Adult", "Overall Mean", "0.860"),
            make_goal(2020, "All", "Overall Mean", "0.865"),
            make_goal(2019, "All", "Arrival", "0.690"),
        ],
        "goals_staging": [make_goal(2021, "All", "Arrival", "0.750")],
        "raw_goals": records(
            "raw_goals",
            ("ED", 2020, "Emergency", "Adults", "Arrival Overall", Decimal("0.700")),
            ("ED", 2020, "Emergency", "Adult", "Arrival", Decimal("0.700")),
            ("ED", 2020, "Emergency", "Emergency", "Overall", Decimal("0.865")),
            (
                "ED",
                2020,
                "Emergency",
                "Pediatric",
                "Overall Assessment (section)",
                Decimal("0.859"),
            ),
            ("ED", 2020, "Emergency", "Adults", "Parking", Decimal("0.650")),
            ("ED", 2020, "Emergency", None, "Tests Overall", Decimal("0.600")),
            ("ED", 2020, "Emergency", "Adults", "Nurses Overall", None),
            ("ED", 2019, "Emergency", "Adults", "Arrival Overall", Decimal("0.690")),
            ("IP", 2020, "Emergency", "Adults", "Arrival Overall", Decimal("0.800")),
        ),
    }


def generate_dirty_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate tables with frequent nulls, duplicates, unmatched keys and misspellings."""
    rng = random.Random(seed)
    return {
        "responses": _generate_dirty_responses(rng),
        **_generate_dirty_questions(rng),
        **_generate_dirty_dimensions(rng),
        **_generate_dirty_goals(rng),
        "calendar": [
            day for day in make_calendar() if day["day_date"] != date(2019, 7, 4)
        ],
    }


# Dates on and adjacent to the default window boundaries, plus one missing from the calendar.
_BOUNDARY_DATES = [
    date.fromisoformat(day)
    for day in (
        "1900-01-01 2017-10-03 2017-10-04 2017-12-01 2017-12-31 2018-01-01 2018-02-28 2018-06-30 "
        "2018-07-01 2019-06-30 2019-07-01 2019-07-04 2019-07-20 2019-12-31 2020-01-01 2020-01-05 "
        "2020-01-06 2020-01-31 2020-02-01 2020-02-29 2020-06-30 2020-07-01"
    ).split()
]


def _generate_dirty_responses(rng: random.Random) -> list[dict]:
    def random_date() -> date | None:
        typical_date = date(2019, 3, 1) + timedelta(rng.randrange(240))
        return rng.choice(
            [*_BOUNDARY_DATES, None] if rng.random() < 0.4 else [typical_date]
        )

    def random_attrs() -> dict:
        received = random_date()
        typical_discharge = received and received - timedelta(rng.randrange(40))
        return {
            "account_key": rng.choice([None, -1, *range(120)]),
            "patient_key": rng.choice([None, -1, *[7] * 10, *range(30)]),
            "service_code": rng.choice([*["ER"] * 16, "PD", "er", "ER ", None]),
            "received_date": received,
            "discharge_date": rng.choice(
                [typical_discharge, typical_discharge, random_date()]
            ),
            "department_key": rng.choice([0, *[378] * 5, *range(379, 384), 999, None]),
            "physician_key": rng.choice([None, -1, *range(1, 8)]),
        }

    def random_value(question: int | None, base_score: int) -> str | None:
        if rng.random() < 0.1:
            return rng.choice(EDGE_CASE_VALUES)
        if question == 326:
            return rng.choice(
                ["5", "9", "17", "18", "45", "45", "62", "90+", " 30 ", "-3"]
            )
        return str(min(5, max(1, base_score + rng.choice([-1, 0, 0, 1]))))

    rows = []
    for survey in [-(2**63), -5, 0, *range(1000, 200_000, 1500), 2**63 - 1]:
        attrs, base_score = random_attrs(), rng.choice([1, 2, 3, 4, 5, 5, 6])
        for question in (
            *SurveyProgram().questions,
            326,
            6,
            7,
            11,
            2001,
            5555,
            -70,
            None,
        ):
            for _ in range(rng.choice([0, *[1] * 8, 2])):
                overrides = dict(
                    rng.sample(list(random_attrs().items()), rng.choice([0] * 9 + [2]))
                )
                row = answer(
                    survey,
                    question,
                    random_value(question, base_score),
                    **{**attrs, **overrides},
                )
                received_at = datetime.combine(
                    max(row["received_date"] or date.min, _BOUNDARY_DATES[1]), time()
                )
                row["loaded_at"] = received_at + timedelta(
                    rng.choice([1.1] * 6 + [0, 6, 36, 400])
                )
                rows.extend([row] * rng.choice([1] * 19 + [3]))
    rng.shuffle(rows)
    return rows


def _generate_dirty_questions(rng: random.Random) -> dict[str, list[dict]]:
    question_ids = [
        question
        for question in (*SurveyProgram().questions, 6, 7, 11, 2001)
        if question != 437
    ]
    domains = [
        "Arrival",
        "Nurses",
        "Doctors",
        "Tests",
        "Café",
        "Shared Decision Making",
    ]
    labels = [
        (
            question,
            domains[index // 5 % 6],
            f"Item {index // 2}",
            rng.choice(["ER", "PD"]),
        )
        for index, question in enumerate(question_ids)
        if question not in (6, 1212)
    ]
    extra_labels = [
        (323, "Arrival", "Other wording", "PD"),
        (324, "arrival ", None, None),
        (330, "Doctors", "Item 3", "ER"),
        (446, "Overall Mean", "The whole visit", "ER"),
        (449, None, None, "PD"),
        (None, "Arrival", "Draft", "ER"),
    ]
    names = [
        (question, None if question == 324 else f"v{question // 2}")
        for question in question_ids
    ]
    return {
        "questions": records("questions", *names),
        "question_attrs": records(
            "question_attrs", *labels, *labels[:3], *extra_labels
        ),
    }


def _generate_dirty_dimensions(rng: random.Random) -> dict[str, list[dict]]:
    birth_dates = [
        None,
        date(1900, 1, 1),
        date(1950, 5, 5),
        date(2000, 2, 29),
        date(2001, 7, 1),
        date(2020, 1, 1),
    ]
    main_location = (10243026, "Main", 1, None, "Emergency Department", 1, "Central")
    return {
        "patients": records(
            "patients",
            *(
                (key, rng.choice(birth_dates), rng.choice(["F", "M", "f", None]))
                for key in range(-1, 25)
            ),
        ),
        "accounts": records(
            "accounts",
            *(
                (
                    key,
                    rng.choice([None, *range(-1, 30)]),
                    rng.choice([None, 0, 378, 379, 380]),
                    rng.choice([None, *_BOUNDARY_DATES]),
                    rng.choice([None, -5, 0, *range(30, 900, 45)]),
                )
                for key in range(10, 220)
            ),
        ),
        "physicians": records(
            "physicians",
            (1, "Doctor One", "Medicine", "Acute"),
            (2, "Doctor One", "Medicine", "Acute"),
            (3, "DOCTOR ONE ", "Medicine", "Acute"),
            (4, "Doctor Four", None, None),
            (5, None, "Medicine", None),
            (6, None, None, None),
        ),
        "departments": records(
            "departments",
            (378, 10243026, "MAIN EMERGENCY DEPT"),
            (379, 10243026, "ANNEX"),
            (380, 20, "MAIN EMERGENCY DEPT"),
            (381, None, None),
            (382, 30, "NOWHERE"),
            (383, 40, "WEST"),
        ),
        "locations": records(
            "locations",
            main_location,
            main_location,
            (*main_location[:5], None, None),
            (20, "East", 2, "Unknown", "Clinic"),
            (20, "East wing", 2, "unknown", "Clinic"),
            (40, None, None, "Medicine", None),
            (None, "Unnumbered", 3, "Surgery", None),
        ),
    }


def _generate_dirty_goals(rng: random.Random) -> dict[str, list[dict]]:
    targets = [None, "0.300", "0.500", "0.824", "0.859", "0.863", "0.880", "1.200"]
    domains = [
        "Arrival",
        "arrival ",
        "Nurses",
        "Doctors",
        "CAFÉ  ",
        "Overall Assessment",
        "x" * 160,
        None,
    ]

    def generate_goals() -> list[dict]:
        return [
            make_goal(
                rng.choice([2019, 2019, 2020, 2020, 2021, None]),
                rng.choice(["All", "All", "Adult", "Peds", "ADULT", None]),
                rng.choice([*domains, "Overall Mean", "Overall Mean"]),
                rng.choice(targets),
                service_code=rng.choice(["ED", "ED", "ED ", None]),
                unit=rng.choice([None, None, "Main"]),
                loaded_at=rng.choice(
                    [None, datetime(2019, 8, 1), datetime(2019, 9, 1)]
                ),
            )
            for _ in range(120)
        ]

    raw_goals = [
        (
            rng.choice(["ED", "ED", "ED", "ed", None]),
            rng.choice([2019, 2020, 2020, None]),
            rng.choice(["Emergency", "Emergency", "emergency", None]),
            rng.choice(["Adults", "Adult", "Emergency", "Pediatric", "NULL", None]),
            rng.choice(
                [*domains, "Arrival Overall", "Overall", "Overall Assessment (section)"]
            ),
            target and Decimal(target),
        )
        for target in targets * 25
    ]
    return {
        "goals": generate_goals(),
        "goals_staging": generate_goals(),
        "raw_goals": records("raw_goals", *raw_goals),
    }
