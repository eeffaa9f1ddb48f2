"""A small test warehouse with common data quality issues. All data is synthetic, including the malformed lines.

Detail tables are skewed: one entity accounts for a third of the rows, and one row is duplicated 150 times.
The data also has null keys, dates and amounts, rows loaded months late or before their event date,
and many tied timestamps.
"""

import random
from datetime import datetime, timedelta

from tests.support import day
from trendscore.sources import tables
from trendscore.sources.tables import Table

DAYS = range(-40, 720)
COPIES = 150

EDGE_CASE_VALUES = [float("nan"), 0.004, -1.0, 2e12, 1.111]
EDGE_CASE_LINES = [
    None,
    "",
    "   ",
    "\t",
    " dishid , saledate,revenue ",
    "DISHID,SALEDATE,REVENUE",
    ",,",
    "1,2015-01-01",
    "1,2015-01-01,2,50",
    "1;2015-01-01;2.50",
    "１２,2015-01-01,1",
    "-1,2015-01-01,1",
    "1" * 18 + ",0001-01-01,-" + "9" * 16 + ".99",
    "1" * 19 + ",2015-01-01,1",
    "1,9999-12-31T23:59:59,0",
    "1,1582-10-10,1",
    "1,0000-01-01,1",
    "1,2015-02-29,1",
    "1,2016-02-29 24:00:00,1",
    "1,2016-02-29 23:59:60,1",
    "1,2015-10-18 00:30:00,1.5",
    "1,2015-1-1,1",
    "1,2015-01-01,1\n",
    "1,2015-01-01,\t1",
    "1,2015-01-01,1.",
    "1,2015-01-01,1.234",
    "1,2015-01-01,NaN",
    "1,2015-01-01,1e3",
    "1,2015-01-01," + "9" * 17,
    " " * 20_000 + "007 , 2015-01-01 , -0.5",
]


def make_edge_case_tables(seed: int = 1) -> dict[Table, list[tuple]]:
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.02 else value

    def make_skewed_key(max_key: int) -> int | None:
        return maybe_null(1 if rng.random() < 1 / 3 else rng.randint(-2, max_key))

    def make_load_time(event_time: datetime) -> datetime:
        return event_time + timedelta(
            hours=rng.choice([26] * 20 + [48, 49, 168, 169, 720, 721, 9000, -2000])
        )

    def make_detail_rows(count: int) -> list[tuple]:
        rows = []
        for row_id in rng.sample(range(10 * count), count):
            event_time = day(
                DAYS[len(rows) % len(DAYS)] + (1 / 24 if rng.random() < 0.01 else 0)
            )
            amount = rng.choice(
                [0.1, 0.1, 0.2, 0, -3, 9e4] + [rng.randint(1, 5000) / 100] * 40
            )
            rows.append(
                (
                    row_id,
                    make_skewed_key(12),
                    maybe_null(event_time),
                    maybe_null(amount),
                    make_load_time(event_time),
                )
            )
        return rows

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        valid_row = next(
            row for row in rows[len(rows) // 3 :] if None not in row and row[-2] > 0
        )
        return rows + rng.sample(rows, 30) + [valid_row] * COPIES

    def make_daily_totals(days=DAYS, invalid_rate: float = 0.0) -> list[tuple]:
        rows = []
        for day_offset in days:
            amount = (
                1000 if 300 <= day_offset < 360 else rng.randint(50_000, 150_000) / 100
            )
            if rng.random() > 0.01:
                rows.append(
                    (
                        day(day_offset),
                        (
                            rng.choice([None, 0, -amount])
                            if rng.random() < invalid_rate
                            else amount
                        ),
                    )
                )
        return rows

    facts = make_detail_rows(4000)
    load_time_offsets = [timedelta(days=-9), timedelta(days=400)]
    corrections = [
        (
            row_id,
            make_skewed_key(12),
            maybe_null(day(rng.choice(DAYS))),
            rng.choice([0, 7, cost]),
            load_time + rng.choice(load_time_offsets),
        )
        for row_id, _, _, cost, load_time in rng.sample(facts, 200)
    ]
    stores = {
        1: make_daily_totals(),
        2: make_daily_totals(invalid_rate=0.004),
        3: make_daily_totals(range(200), invalid_rate=0.1),
        4: [(day(5), None), (day(9), None)],
        5: [(day(1), None), (day(3), 5), (day(3.5), None), (day(3.25), 6), (day(7), 0)],
    }
    matches = []
    for match_id in rng.sample(range(9000), 700):
        kickoff = day(rng.randrange(-5, 60) * 4 + rng.choice([0, 0.75]), 2020)
        goals = [
            maybe_null(rng.choice([0, 0, 1, 1, 1, 2, 2, 3, 5] * 5 + [-1])) for _ in "ha"
        ]
        matches.append(
            (
                match_id,
                maybe_null(kickoff),
                make_skewed_key(25),
                make_skewed_key(25),
                *goals,
                make_load_time(kickoff),
            )
        )
    teams = [
        (
            team,
            maybe_null(f"Team {team}"),
            rng.choice(["Åland", "aland", "aland ", "", None]),
        )
        for team in range(22)
    ]
    events = [
        (
            rng.randrange(3000),
            maybe_null(day(hour / 24 + rng.random() / 24, 2024)),
            make_skewed_key(6),
            maybe_null(value),
        )
        for hour in range(700)
        for value in [rng.randint(1, 9000) / 100 for _ in range(4)]
        + [rng.choice(EDGE_CASE_VALUES)]
    ]
    product_sales = [
        (row[0], maybe_null(rng.choice([1, 1, 1, 2, 9])), *row[1:])
        for row in make_detail_rows(9000)
    ]
    return {
        tables.PRODUCT_SALES: with_duplicates(product_sales),
        tables.MARKET_SUMMARY: make_daily_totals(),
        tables.STORE_SUMMARY: [
            (store, *row, make_load_time(row[0]))
            for store, rows in stores.items()
            for row in rows
        ],
        tables.DISH_SALES: with_duplicates(make_detail_rows(4000)),
        tables.RESTAURANT_SUMMARY: make_daily_totals(),
        tables.DISH_FEED: [
            (line_id, f"dishes_{line_id % 3}.csv", text)
            for line_id, text in enumerate(EDGE_CASE_LINES * 2)
        ],
        tables.STAGED_TREATMENTS: with_duplicates(facts[200:] + corrections),
        tables.STAGED_HOSPITAL_SUMMARY: make_daily_totals(invalid_rate=0.002),
        tables.TREATMENT_FACTS: facts[:-200],
        tables.HOSPITAL_SUMMARY_FACTS: make_daily_totals(),
        tables.MATCHES: with_duplicates(matches),
        tables.TEAMS: teams
        + teams[:2]
        + [(5, "Another name", "Zed"), (None, "Nobody", "Nowhere")],
        tables.EVENTS: events + events[:40],
    }
