"""A small synthetic bank dataset of edge cases: hot keys, ties, nulls, boundary values and malformed text."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

# In some time zones, daylight saving time skips from 02:00 to 03:00 on this day.
START = datetime(2024, 3, 10, 1, 30)
TIME_GAPS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 1, 30, 60, 60.000001, 400, 400, 1200, 3600, 3600.000001)
]
# The last prefix sorts highest by code point, but not by UTF-16 code unit.
ID_PREFIXES = [
    "",
    "0",
    "00",
    "Z",
    "a",
    "я",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{CREDIT CARD}",
]
CITIES = ["Альфа", "Альфа", "Бета", "БЕТА", "Бета ", "", None]
AMOUNT_TEXTS = [
    *[
        "10",
        "10,5",
        "10.50",
        "1 234,565",
        " +3 ",
        "-0,005",
        "9999999999999999,994",
        "",
        None,
    ]
    * 3,
    *[
        "9999999999999999,995",
        "1,234.56",
        "1e3",
        ".5",
        "5.",
        " ",
        "5\n",
        "1\N{NO-BREAK SPACE}000",
        "１",
    ],
]
BAD_TIMES = [
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01T10:00:00",
    "2024-3-1 1:00:00",
    "2024-03-01",
]
MIXED_TIMES = [
    "01.03.2024 10:15:00",
    "2024-03-01 10:15:00",
    "10.03.2024 02:30:00",
    "30.02.2024 10:15:00",
    "01.03.2024",
]
ENTRY_DATES = [
    "2024-02-10",
    "2024-03-10 02:30:00",
    "45353",
    "45353.75",
    "0",
    "100000",
    "2024-03-01 25:00:00",
    "",
    None,
]
FILE_NAMES = [
    *(
        template.format(day)
        for day in ("28022024", "29022024", "01032024", "01032024", "04032024")
        for template in (
            "transactions_{}.txt",
            "terminals_{}.xlsx",
            "passport_blacklist_{}.xlsx",
        )
    ),
    "transactions_30022024.txt",
    "transactions_01010000.txt",
    "transactions_02032024.txt\n",
    "old/transactions_02032024.txt",
    "terminals_02032024.txt",
    "terminals_02032024.xlsx.backup",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every table in a dataset, except for the branch files."""
    rng = random.Random(seed)
    choice = rng.choice
    passports = [
        f"{series} {number}" for series in ("00", "11") for number in range(4)
    ] + ["00-1", "001", "--", ""]
    expiry_dates = [
        None,
        None,
        date(2030, 1, 1),
        date(2024, 2, 10),
        date(2024, 2, 26),
        date(2024, 3, 27),
    ]
    clients = [f"{choice(ID_PREFIXES)}C{number}" for number in range(24)]
    accounts = [f"A{number}" for number in range(24)]
    cards = ["", *(f"K{number}" for number in range(29))]
    terminals = ["", "K1", *(f"T{number}" for number in range(12))]

    def make_client_attributes() -> tuple:
        names = (
            choice([name, name, name, "", None])
            for name in ("Иванов", "Иван", "Иванович")
        )
        return (
            *names,
            choice([*passports, None]),
            choice(expiry_dates),
            choice(["", None, "00 1", *map(str, range(20))]),
        )

    def make_terminal_attributes() -> tuple:
        return (
            choice(["POS", "POS", "ATM", None]),
            choice(CITIES),
            choice(["ул. Первая", "ул. Первая", "я" * 255, None]),
        )

    def make_load_time() -> datetime:
        return datetime(2024, 2, 8, 12) + timedelta(days=rng.randrange(8))

    facts = []
    while len(facts) < 900:
        card = "K0" if rng.random() < 0.35 else choice([*cards, "unknown", None])
        time = START - timedelta(
            days=choice([0, 14, 15, 27, 28, 29, 30, 43, 44, 20_000]),
            minutes=rng.randrange(120),
        )
        terminal, is_probing = choice(terminals), rng.random() < 0.4
        for remaining in reversed(range(rng.randint(1, 7))):
            time += choice(TIME_GAPS[:8] if is_probing else TIME_GAPS)
            amount = (
                100 * (remaining + 1)
                if is_probing
                else choice([10, 10, 10, 10, 11, 0, -5, 5000, 10**16 - 1])
            )
            result = (
                ("REJECT" if remaining else "SUCCESS")
                if is_probing
                else choice(["SUCCESS"] * 6 + ["REJECT", "success"])
            )
            values = [
                time,
                card,
                choice(["PAYMENT"] * 4 + ["REFUND"]),
                Decimal(amount),
                result,
            ]
            values.append(
                terminal if rng.random() < 0.6 else choice([*terminals, "unknown"])
            )
            values = [None if rng.random() < 0.03 else value for value in values]
            facts.append(
                (f"{choice(ID_PREFIXES)}-{len(facts)}", *values, make_load_time())
            )

    file_ids = range(len(FILE_NAMES) + 1)

    def make_feed_line() -> tuple:
        trans_id = choice(
            [
                choice(facts)[0],
                "hot",
                "",
                None,
                "x" * 21,
                *[f"new{rng.randrange(150)}"] * 10,
            ]
        )
        time = f"{(choice(facts)[1] or START) + choice(TIME_GAPS):%Y-%m-%d %H:%M:%S}"
        fields = (
            choice([time] * 40 + BAD_TIMES + ["", None]),
            choice(AMOUNT_TEXTS),
            choice(["K0", choice(cards)]),
        )
        return (
            trans_id,
            *fields,
            "PAYMENT",
            choice(["SUCCESS", "REJECT", ""]),
            choice([*terminals, "T" * 11]),
            choice(file_ids),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 5)

    entry_dates = [
        date(2024, 1, 1),
        date(2024, 2, 9),
        date(2024, 2, 10),
        date(2024, 3, 10),
        date(2025, 1, 1),
    ]
    entries = sorted(
        {
            (choice(passports[1:4] + passports[8:]), choice(entry_dates))
            for _ in range(10)
        }
    )
    tables = {
        "bank_clients": [(client, *make_client_attributes()) for client in clients],
        "bank_accounts": [("A0", date(2024, 2, 25), clients[0])]
        + [
            (account, choice(expiry_dates), choice([*clients, "gone", "", None]))
            for account in accounts[1:]
        ],
        "bank_cards": [
            (card, "A0" if card < "K2" else choice([*accounts, "gone", None]))
            for card in cards
        ],
        "dim_terminals": [
            (terminal, *make_terminal_attributes(), make_load_time(), make_load_time())
            for terminal in terminals[:-2]
        ],
        "fact_transactions": facts,
        "fact_blacklist": [(*entry, make_load_time()) for entry in entries],
        "review_labels": [("unknown", True)]
        + [(row[0], choice([True, False, False, None])) for row in facts[::3]],
        "feed_files": [
            (*id_and_name, datetime(2024, 3, rng.randint(2, 7), choice([0, 23])))
            for id_and_name in enumerate(FILE_NAMES)
        ],
        "feed_transactions": add_duplicates([make_feed_line() for _ in range(900)]),
        "feed_terminals": add_duplicates(
            [
                (
                    choice([*terminals, "T" * 11, None]),
                    *make_terminal_attributes(),
                    choice(file_ids),
                )
                for _ in range(220)
            ]
        ),
        "feed_blacklist": add_duplicates(
            [
                (
                    choice([*passports, "9" * 21, None]),
                    choice(ENTRY_DATES),
                    choice(file_ids[3:]),
                )
                for _ in range(90)
            ]
        ),
    }
    for number in range(40):
        tables["feed_transactions"].append(
            (f"form{number % 9}", choice(MIXED_TIMES), *[None] * 5, choice([0, 3]))
        )
        tables["feed_blacklist"].append(
            (f"form{number % 9}", choice(MIXED_TIMES), choice([5, 8]))
        )

    def make_export(rows: list[tuple]) -> list[tuple]:
        def mutate_row(row: tuple) -> tuple:
            index = rng.randrange(len(row))
            edge_values = (
                [None, "x" * 31, "new"] if isinstance(row[index], str) else [None]
            )
            return (
                *row[:index],
                choice([choice(rows)[index]] * 6 + edge_values),
                *row[index + 1 :],
            )

        export_rows = [
            mutate_row(row) if rng.random() < 0.4 else row
            for row in rows[:-1] + rows[3:5]
        ]
        return [
            (number, *row)
            for number, row in enumerate(
                add_duplicates([*export_rows, (None, *rows[0][1:])])
            )
        ]

    return tables | {
        f"export_{name}": make_export(tables[f"bank_{name}"])
        for name in ("clients", "accounts", "cards")
    }
