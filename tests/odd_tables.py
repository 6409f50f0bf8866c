"""Generate a small synthetic dataset with far more skew and bad records than real data.

A single user, domain, item and film each account for over a third of the rows. Timestamps fall on
or next to hour, day and session boundaries, any field may be null, and strings are intentionally
corrupted.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from urllib.parse import quote

from footfall.functions.times import DAY_MS, MINUTE_MS, utc_ms
from footfall.sources.schemas import EVENT_FIELDS, TABLE_SCHEMAS
from footfall.sources.tables import table_path
from tests.helpers import write_table

USERS = [f"u{n}" for n in range(30)] + ["", "-", "U1", "é😀", "éｚ"]
HOSTS = [f"d{n}.test" for n in range(12)] + [
    "D1.test",
    "a_b.test",
    "ёж.test",
    "[::1]",
    "owww.test",
]
WEB_CATEGORIES = ["cars", "Jobs", "jobs", "tv.video", "a`b", ""]
SHOP_CATEGORIES = ["Toys", "Pet beds", "PET-BEDS", "Pet beds ", "Чай", "(none)", ""]
ITEMS = [
    "x",
    "X",
    "tv 4.5",
    "TV-4.5",
    "Café (2+1), 50%",
    "a:b",
    "${x}",
    "",
    "i1",
    "i2",
    "i3",
]
EVENT_TYPES = ["view", "buy", "buy", "buy", "view", "cart", "BUY", "buy ", ""]
PRICES = [100, 0, -7, 5, 10_000]
URL_TEMPLATES = [
    "http://{}/",
    "https://www.{}",
    "http://www.www.{}:80?q=http://z.test",
    "http://me@{}#top",
    "HTTP://{}/a+b",
    'http://{}/a "b"\t\\',
    "http://{}:port/",
    "http://{}/%zz",
    "ftp://{}",
    "{}/x",
    "http:///{}",
]
FIRST_DAY = datetime(2024, 2, 17, tzinfo=timezone.utc)
NUM_DAYS = 23


def write_edge_case_tables(output_dir, seed=0):
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def sample_skewed(values):
        return maybe_null(values[0] if rng.random() < 0.35 else rng.choice(values))

    def make_timestamp(day=None):
        if rng.random() < 0.03:
            return rng.choice([0, -1, -3 * DAY_MS, utc_ms("2000-01-01")])
        day = rng.randrange(NUM_DAYS) if day is None else day
        time_of_day_ms = rng.choice([0, 0, 1, 2, 18, 36, 47]) * 30 * MINUTE_MS
        return (
            utc_ms(FIRST_DAY.isoformat())
            + day * DAY_MS
            + time_of_day_ms
            + rng.choice([-1, 0, 0, 1])
        )

    def make_url():
        template = sample_skewed(URL_TEMPLATES)
        url = template and template.format(sample_skewed(HOSTS) or "")
        return quote(url, safe="") if url and rng.random() < 0.1 else url

    def make_shop_event(day=None):
        return *map(
            sample_skewed, (USERS, EVENT_TYPES, SHOP_CATEGORIES, ITEMS, PRICES)
        ), make_timestamp(day)

    def make_payload(day):
        uid, event_type, category, item, price, ts_ms = make_shop_event(
            day - rng.choice([0, 0, 0, 1, 9])
        )
        price = rng.choice([price, price, str(price), 2.5, "1 299,00"])
        values = (
            event_type,
            category,
            item,
            price,
            uid,
            rng.choice([ts_ms] * 6 + [str(ts_ms), "?", None]),
        )
        text = json.dumps(
            dict(zip(EVENT_FIELDS, values)), ensure_ascii=rng.random() < 0.5
        )
        return maybe_null(
            rng.choice([text] * 30 + [text[:-1], f"{text}}}", f"[{text}]", ""]).encode()
        )

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 20

    def make_visits():
        return [
            maybe_null((maybe_null(make_timestamp()), make_url()))
            for _ in range(rng.randrange(30))
        ]

    records, offset = [], 0
    for day in range(NUM_DAYS):
        for value in add_duplicates([make_payload(day) for _ in range(40)]):
            offset += rng.choice([1, 1, 1, 2, 40_000])
            arrival_time = FIRST_DAY + timedelta(
                days=day, hours=rng.choice([0, 3, 12, 20.5])
            )
            records.append((offset, rng.choice([0, 0, 1, 7]), arrival_time, value))

    related_domain_visits = [
        (n * MINUTE_MS, f"http://s{abs(3 - n % 6)}.test") for n in range(13)
    ]
    raters = [str(n) for n in range(25)]
    films = [str(n) for n in range(1, 12)] + ["01", ""]
    scores = [*"412345", "10", "4.5", "", " 5"]
    timestamps = ["9", "10", "10", "n/a", "-1"]
    tables = {
        "raw_logs": [
            (
                sample_skewed(USERS),
                sample_skewed([str(make_timestamp())] * 9 + ["-"]),
                make_url(),
            )
            for _ in range(900)
        ],
        "segment_docs": [
            (maybe_null([sample_skewed(USERS[:9]) for _ in range(n)]),)
            for n in (2, 0, 9, 3)
        ],
        "web_logs": [
            (sample_skewed(USERS), maybe_null(make_visits())) for _ in range(120)
        ]
        + [("s", related_domain_visits)],
        "domain_cats": [
            (sample_skewed([*HOSTS, ""]), sample_skewed(WEB_CATEGORIES))
            for _ in range(25)
        ],
        "shop_visits": [
            (*row[:-1], maybe_null(row[-1]))
            for row in map(make_shop_event, [None] * 900)
        ],
        "film_ratings": [
            tuple(map(sample_skewed, (raters, films, scores, timestamps)))
            for _ in range(900)
        ],
    }
    tables = {name: add_duplicates(rows) for name, rows in tables.items()}
    tables["shop_topic"] = records
    tables["client_profiles"] = [
        (uid, sample_skewed("FMf"), sample_skewed([25, -1, 18, 54, 55, 200]))
        for uid in [*USERS[::2], "idle"]
    ]
    for name, rows in tables.items():
        write_table(table_path(output_dir, name), rows, TABLE_SCHEMAS[name])
    return str(output_dir)
