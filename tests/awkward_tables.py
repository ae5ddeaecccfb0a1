"""Random low-cardinality tables in which ties, duplicates and boundary cases are common.

All names, addresses, phone numbers and malformed values here are synthetic test data.
"""

from datetime import date, datetime, timedelta
from random import Random

from rollbook.functions.dates import OPEN_END_DATE

# Dates around the report date, year and month boundaries, and leap days.
EDGE_CASE_DATES = [date.fromisoformat(text) for text in """
        1960-02-29 1969-12-31 1996-02-29 2000-02-29 2001-02-28 2001-03-01 2003-12-31 2004-01-01
        2004-12-31 2005-01-01 2017-06-30 2019-06-30 2019-07-01 2019-12-30 2019-12-31 2020-01-01
        2020-02-29 2020-05-31 2020-06-01 2020-06-29 2020-06-30 2020-07-01 2023-06-30 2023-07-01
    """.split()]
AMOUNTS = [
    None,
    0,
    1,
    3,
    6,
    30_000,
    30_001,
    48_000,
    75_000,
    1_500_000,
    6_000_000,
    2**31 - 1,
]
NEGATIVE_AMOUNTS = [-1, -90_000, -(2**31)]
NAMES = [
    *(
        "",
        " ",
        "a",
        "b",
        "ab",
        "ba",
        "abb",
        "Ann Lee",
        " ann   LEE ",
        "Anne Lee",
        "Ann Le",
    ),
    *(
        "Ann\tLee",
        "Änn Lee",
        "Änn Lee",
        "Ann Lee🌿",
        "🌿nn Lee",
        "Іван Мороз",
        "ІВАН МОРОЗ",
    ),
    *("é" * 255, "é" * 256, "🌿" * 255),
]
EMAILS = [
    *(
        None,
        "",
        "  ",
        "office@campus.example",
        "OFFICE@Campus.Example",
        " office@campus.example",
    ),
    *("é@post.example", "É@post.example", "x" * 65, "x" * 66),
]
BIRTH_DATES = [
    None,
    date(1000, 1, 1),
    date(1997, 12, 31),
    date(1998, 1, 1),
    date(2002, 1, 1),
]
BIRTH_DATES += [date(2002, 12, 31), date(2003, 1, 1)]
BAD_DATE_TEXTS = [
    *(
        "",
        "2001",
        "2001-02-29",
        "0999-12-31",
        "2002-1-01",
        " 2002-01-01",
        "2002-01-01\n",
    ),
    *("2002-01-01 00:00", "01.01.2002", "2002-13-01", "２００２-01-01"),
]


def generate_edge_case_tables(
    seed: int, hot_share: float = 0.0
) -> dict[str, list[tuple]]:
    """Generate rows for every input table.

    ``hot_share`` controls skew: it is the fraction of rows assigned the lowest value of each key.
    """
    rng = Random(seed)
    amounts = AMOUNTS if hot_share else AMOUNTS + NEGATIVE_AMOUNTS

    def random_key(cardinality: int) -> int:
        return 1 if rng.random() < hot_share else rng.randint(1, cardinality)

    def choose_weighted(value, otherwise=None, probability: float = 0.9):
        return value if rng.random() < probability else otherwise

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows[: len(rows) // 5], k=len(rows) // 5)
        rng.shuffle(rows)
        return rows

    def random_date() -> date:
        uniform_date = date(1998, 1, 1) + timedelta(rng.randrange(9_000))
        return choose_weighted(rng.choice(EDGE_CASE_DATES), uniform_date, 0.7)

    def random_period() -> tuple:
        start, end = sorted(
            [random_date(), choose_weighted(random_date(), OPEN_END_DATE, 0.7)],
            reverse=rng.random() < 0.05,
        )
        return choose_weighted(start, probability=0.95), choose_weighted(
            end, probability=0.95
        )

    def random_salary() -> int | None:
        return choose_weighted(rng.randrange(20_000, 900_000), rng.choice(amounts), 0.6)

    def random_timestamp() -> datetime:
        return datetime(2020, 6, 30) + timedelta(
            rng.randrange(3), microseconds=-rng.randrange(2)
        )

    def make_assignments(count: int) -> list[tuple]:
        depts = [
            choose_weighted(f"d{random_key(9)}", f"D{random_key(2)}")
            for _ in range(count)
        ]
        return add_duplicates(
            [(random_key(60), dept, *random_period()) for dept in depts]
        )

    def make_student() -> tuple:
        email = choose_weighted(
            f"s{random_key(400)}@post.example", rng.choice(EMAILS), 0.7
        )
        name = rng.choice(NAMES)
        birth_date = rng.choice(BIRTH_DATES)
        return (
            2**32 + random_key(250),
            choose_weighted(random_key(34)),
            random_key(22),
            name,
            email,
            birth_date,
        )

    def make_intake_student() -> tuple:
        *values, birth_date = make_student()
        birth_date = choose_weighted(
            birth_date and birth_date.isoformat(),
            rng.choice([*BAD_DATE_TEXTS, "1582-10-10"]),
        )
        return (
            *[choose_weighted(value, probability=0.98) for value in values],
            birth_date,
        )

    def make_key_changes(cardinality: int) -> list[tuple]:
        change_numbers = rng.sample(range(1_000), 40)
        return [
            (
                number,
                random_key(cardinality),
                choose_weighted(random_key(cardinality), probability=0.85),
            )
            for number in change_numbers
        ]

    def random_name() -> str | None:
        return choose_weighted(rng.choice(NAMES))

    return {
        "employees": [
            (number, random_name(), random_name(), choose_weighted(random_date()))
            for number in range(1, 56)
        ],
        "salaries": add_duplicates(
            [(random_key(50), random_salary(), *random_period()) for _ in range(300)]
        ),
        "dept_emp": make_assignments(400 if hot_share else 150),
        "dept_manager": make_assignments(90),
        "salary_changes": add_duplicates(
            [
                (
                    number,
                    random_key(65),
                    random_salary(),
                    choose_weighted(random_date()),
                    random_timestamp(),
                )
                for number in range(150)
            ]
        ),
        "teachers": [
            (number, rng.choice(NAMES), random_key(40)) for number in range(1, 31)
        ],
        "courses": [
            (number, rng.choice(NAMES), *random_period()) for number in range(1, 21)
        ],
        "students": add_duplicates([make_student() for _ in range(350)]),
        "student_intake": [
            (row_id, random_key(250), random_timestamp(), *values)
            for row_id, values in enumerate(
                add_duplicates([make_intake_student() for _ in range(300)])
            )
        ],
        "teacher_intake": [
            (
                row_id,
                choose_weighted(None, random_key(70), 0.5),
                random_name(),
                choose_weighted(random_key(160)),
            )
            for row_id in rng.sample(range(-500, 500), 90)
        ],
        "teacher_changes": make_key_changes(50),
        "course_changes": make_key_changes(40),
    }
