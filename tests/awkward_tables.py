"""Small synthetic raw tables for testing edge cases.

They cover nulls in every nullable column, timestamps on and one microsecond off each boundary, near-matching
strings, key skew (one user accounts for a third of each log) and one heavily duplicated row.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import at

TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
START, END = at("01-01"), at("03-04")
BOUNDARY_TIMESTAMPS = [
    START,
    END,
    *map(at, ("01-08", "01-22", "02-05", "02-06", "02-19", "02-20", "02-29", "03-03")),
]
EVENT_GAPS = [
    0 * TICK,
    TICK,
    MINUTE,
    MINUTE,
    30 * MINUTE,
    30 * MINUTE + TICK,
    HOUR,
    DAY,
    DAY - TICK,
]

EXPERIMENTS = [
    ("feed_two", "feed", at("01-08"), at("02-19"), "A", [("A", 1), ("B", 3)]),
    (
        "feed_odd",
        "feed",
        at("01-20 13:30"),
        at("03-01 06"),
        "A",
        [("B", 2), (None, 5), ("A", 3), ("B", 2), ("C", 0)],
    ),
    (
        "feed_no_control",
        "feed",
        at("02-19"),
        END,
        "absent",
        [("A", 2_000_000_000), ("B", 2_000_000_000)],
    ),
    ("font", "shop", at("01-01"), at("01-22"), "A", [("A", 1), ("B", 1), ("C", 1)]),
    ("payment_funnel", "shop", at("01-22"), at("02-26"), "A", [("A", 1), ("B", 1)]),
    (
        "shop_layout",
        "shop",
        at("02-05 12:00"),
        END,
        "B",
        [("A", 1), ("B", 1), ("C", None)],
    ),
    ("lone_arm", "mail", at("01-15"), at("02-15"), "A", [("A", 7), ("B", -1), None]),
    ("без_плана", "shop", at("03-01"), at("03-01"), "A", []),
]
TITLES = [
    'A "quoted", name',
    "back\\slash\\",
    '\\"',
    " outer ",
    "two\nlines",
    "a\r\nb",
    "#1",
    "霧",
    "N/A",
    "  ",
    "",
]
NUMBER_STRINGS = [
    *[
        "0",
        "7",
        " 7,5 ",
        "7.50",
        "10",
        "10.0",
        "10,01",
        "74",
        "075",
        "100",
        "100.0",
        "100.000000000000000000001",
    ],
    *[
        "101",
        "-1",
        "+5",
        "1e1",
        "NaN",
        "7/10",
        "7.",
        ".5",
        "٧",
        "7\n",
        "\t7",
        "9" * 400,
        "TBD",
        "n/A",
        "",
        "  ",
        None,
    ],
]
YEAR_STRINGS = [
    "2009",
    "2009.0",
    "2009,00",
    "2009.5",
    " 1950 ",
    "1949",
    "2030",
    "2031",
    "0999",
    "2009\n",
    "tbd",
    "",
    None,
]
URLS = [
    "https://shop.example/?utm_source=a&utm_medium=b&utm_campaign=spring_12",
    "https://shop.example/?UTM_Source=A%20b&utm_source=second&utm_campaign=x_1234567890",
    "https://shop.example/?old_utm_source=x&utm_medium=&utm_medium=late&utm_campaign=_007#utm_source=no",
    "https://shop.example/#?utm_source=in_fragment",
    "https://shop.example/&utm_source=before?x=1?utm_medium=no&utm_campaign=a=b?c_5\n",
    "?utm_source= padded &&utm_campaign=wave_٣",
    "https://shop.example/?" + "junk=1&" * 3000 + "utm_campaign=far_9",
    *["utm_source=bare", "?", "", None],
]


def generate_edge_case_tables(seed: int, users: int) -> dict[str, list[tuple]]:
    """Generate rows for every raw table, with about 25 log rows per user."""
    rng = _RandomSampler(seed, users)
    return {
        **_generate_product_tables(rng),
        **_generate_shop_tables(rng),
        **_generate_catalogue_tables(rng),
        **_generate_call_tables(rng),
        **_generate_trade_tables(rng),
        **_groups(rng),
    }


class _RandomSampler(random.Random):
    def __init__(self, seed: int, size: int) -> None:
        super().__init__(seed)
        self.size = size
        self.users = [-5, 0, 2**62, *range(1, size)][:size]

    def one(self, *options):
        return self.choice(options)

    def user(self):
        return (
            self.users[0]
            if self.random() < 1 / 3
            else self.choice([*self.users, None, 777_777])
        )

    def moment(self):
        midnight = START + self.randrange(-3, 66) * DAY
        boundary = self.choice(BOUNDARY_TIMESTAMPS)
        typical = midnight + self.randrange(96) * 15 * MINUTE
        edge = self.one(
            datetime(1969, 12, 31, 23, 59),
            datetime(2034, 1, 1),
            boundary + TICK,
            boundary - TICK,
            boundary,
        )
        return self.one(typical, typical, typical, typical, midnight, edge)

    def bursts(self, count: int, max_length: int):
        """Yield bursts of (user, timestamp) pairs, often spaced by exactly the session timeout or one day."""
        for _ in range(count):
            user, ts = self.user(), self.moment()
            for _ in range(self.randint(1, max_length)):
                yield user, ts
                ts += self.choice(EVENT_GAPS)

    def arrival(self, event_time):
        if not START - 10 * DAY < event_time < END + 10 * DAY:
            return START + self.randrange(63) * DAY
        delay = self.one(
            HOUR, HOUR + TICK, 72 * HOUR, 72 * HOUR + TICK, 5 * DAY, -TICK, -DAY
        )
        return event_time + self.one(0 * TICK, 1500 * TICK, MINUTE, delay)

    def amount(self):
        typical = Decimal(self.randrange(1, 9000)) / 100
        return self.one(
            typical,
            typical,
            typical,
            *map(Decimal, ("9.99", "9.99", "0", "-9.99", "98765432.10")),
            None,
        )

    def repeated(self, rows: list[tuple]) -> list[tuple]:
        rows = (
            rows
            + self.choices(rows, k=len(rows) // 10)
            + [self.choice(rows)] * (len(rows) // 3)
        )
        self.shuffle(rows)
        return rows


def _generate_product_tables(rng: _RandomSampler) -> dict[str, list[tuple]]:
    accounts = [
        (
            user,
            rng.one(rng.moment(), START - 400 * DAY, None),
            rng.one("f", "m", None),
            rng.one(-1, 30, 999, None),
            rng.one("Aland", "aland ", "unknown", "{chat} %s", None),
            rng.one("", "Zed", "Éze", "𝒜", "ﬁn", None),
            rng.one("ios", "android", "IOS", None),
            rng.one("ads", "organic", None),
        )
        for user in rng.users
    ]
    actions = ["view"] * 6 + ["like"] * 3 + ["View", "share", None]
    peak_events = [
        (rng.user(), at("02-27") + rng.randrange(72 * 60) * MINUTE)
        for _ in range(rng.size * 10)
    ]
    feed = [
        (
            i,
            user,
            rng.one(*range(5, 19), None),
            rng.choice(actions),
            ts,
            rng.arrival(ts),
        )
        for i, (user, ts) in enumerate([*rng.bursts(rng.size * 6, 8), *peak_events])
    ]
    messages = [
        (i, user, rng.one(rng.user(), rng.user(), user), ts, rng.arrival(ts))
        for i, (user, ts) in enumerate(rng.bursts(rng.size * 3, 4))
    ]
    assignments = [
        (
            user,
            name,
            rng.one(*"AAABBBC"),
            rng.one(start, start, start, start + DAY, start - TICK, end, rng.moment()),
        )
        for name, _, start, end, *_ in [*EXPERIMENTS, ("unlisted", "feed", START, END)]
        for user in [*rng.users, 777_777]
        for _ in range(rng.one(0, 0, 1, 1, 1, 1, 2))
    ]
    return {
        "app_users": accounts,
        "feed_actions": rng.repeated(feed),
        "message_actions": rng.repeated(messages),
        "experiments": EXPERIMENTS,
        "assignments": rng.repeated(assignments),
    }


def _generate_shop_tables(rng: _RandomSampler) -> dict[str, list[tuple]]:
    channels = ["search", "social", "Search", "unknown", None]
    visits = [
        (
            -i if i % 2 else i,
            user,
            ts,
            rng.one(ts, ts - TICK, ts + rng.randrange(10**9) * TICK, ts + MINUTE, None),
            rng.one(*channels, "organic"),
            rng.one("phone", "tablet", "", None),
            rng.choice(URLS),
        )
        for i, (user, ts) in enumerate(rng.bursts(rng.size * 4, 3))
    ]
    event_names = ["main_screen", "product_page", "cart", "payment"] * 3 + [
        "Cart",
        None,
    ]
    events = [
        (i, user, rng.choice(event_names), ts, rng.one('{"build": 1}', '{"bui', None))
        for i, (user, ts) in enumerate(rng.bursts(rng.size * 4, 12))
    ]
    retries = [
        (-i - 1, *event[1:4], None)
        for i, event in enumerate(rng.choices(events, k=rng.size))
    ]
    purchases = [
        (i, *purchase, rng.amount())
        for i, purchase in enumerate(rng.bursts(rng.size * 4, 2))
    ]
    costs = [
        (
            campaign,
            (START + day * DAY).date(),
            rng.one(*channels, "print"),
            rng.amount(),
        )
        for campaign in range(3)
        for day in range(-1, 40)
    ]
    tables = {
        "visits": visits,
        "shop_events": events + retries,
        "purchases": purchases,
        "ad_costs": costs,
    }
    return {name: rng.repeated(rows) for name, rows in tables.items()}


def _generate_catalogue_tables(rng: _RandomSampler) -> dict[str, list[tuple]]:
    titles = [
        (
            i,
            rng.one(*TITLES, None),
            rng.one("Deck", " deck ", "DECK ", "Cube", "Unknown", "tbd", " ", None),
            rng.one("Racing", "racing ", "Puzzle", "Ёлка", f"rare {i}", "", None),
            rng.one("All", "all", None),
            rng.choice(YEAR_STRINGS),
            rng.one(rng.choice(NUMBER_STRINGS), str(rng.randrange(101))),
            rng.one(rng.choice(NUMBER_STRINGS), f"{rng.randrange(10)}.1"),
        )
        for i in range(rng.size * 3)
    ]
    sales = [
        (
            rng.one(0, rng.randrange(-3, len(titles)), rng.randrange(len(titles))),
            rng.one(1949, 1950, 2001, 2002, 2003, 2005, 2030, 2031, None),
            rng.one("north", "North", "east", None),
            rng.amount(),
        )
        for _ in range(rng.size * 12)
    ]
    return {"game_titles": titles, "game_sales": rng.repeated(sales)}


def _generate_call_tables(rng: _RandomSampler) -> dict[str, list[tuple]]:
    calls = [
        (
            i,
            rng.one(1, 1, 1, 2) if i else 3,
            rng.one(0, *[rng.randrange(rng.size // 3 + 1)] * 4, None),
            rng.moment(),
            rng.one("in", "in", "in", "in", "out", "out", "IN", None),
            rng.one(True, False, False, False, None),
            rng.one(-1, 0, 10, 20, 50, rng.randrange(150), 150, None),
            rng.one(
                -1,
                0,
                60,
                rng.randrange(200),
                rng.randrange(200),
                rng.one(2**31 - 1, 90, 80),
                None,
            ),
        )
        for i in range(rng.size * 30)
    ]
    return {"call_log": rng.repeated(calls)}


def _generate_trade_tables(rng: _RandomSampler) -> dict[str, list[tuple]]:
    def sample_key():
        return rng.one(0, rng.randrange(rng.size + 2), rng.randrange(rng.size), None)

    def sample_nation_key():
        return rng.one(0, 1, 2, 3, 99, None)

    def sample_date():
        year_start = datetime(rng.randrange(1997, 2002), 1, 1)
        return rng.one(year_start, year_start - TICK, year_start + 100 * DAY, None)

    ids = range(rng.size)
    prices = [12.5, 100.0, -3.0, float("nan"), float("inf"), float("-inf"), None]
    line_items = [
        (rng.randrange(40), sample_key(), sample_key(), *[None] * 7, sample_date())
        for _ in range(rng.size * 40)
    ]
    return {
        "region": [(0, "East"), (1, "West")],
        "nation": [(i, f"Nation {i}", i % 2) for i in range(4)],
        "customer": [
            (i, rng.one("Ada", None), sample_nation_key(), 0.0, rng.one("A", "B", None))
            for i in ids
        ],
        "supplier": [(i, rng.one("Bo", None), sample_nation_key()) for i in ids],
        "part": [
            (i, None, rng.one("X", None), None, rng.one(25, 26, 50, None), 1.0)
            for i in ids
        ],
        "orders": [
            (i, sample_key(), None, rng.choice(prices), sample_date())
            for i in range(rng.size * 5)
        ],
        "lineitem": rng.repeated(line_items),
    }


def _groups(rng: _RandomSampler) -> dict[str, list[tuple]]:
    experiments = [
        ("stickers", at("01-08"), at("02-26"), "A"),
        ("threads", at("01-20 13:30"), END, "B"),
    ]
    assignments = [
        (
            user,
            name,
            rng.one(*[user_index // 3] * 12, -1),
            rng.one(*"AAB"[user_index // 3 % 3] * 15, "C"),
            rng.one(*[start] * 6, start + DAY, start - TICK, end),
        )
        for name, start, end, _ in [*experiments, ("unlisted", START, END, "A")]
        for user_index, user in enumerate(rng.users)
        for _ in range(rng.one(0, 1, 1, 1, 2))
    ]
    experiments.append(("idle", START, END, "A"))
    return {
        "group_experiments": experiments,
        "group_assignments": rng.repeated(assignments),
    }
