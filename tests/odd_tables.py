"""Generate small tables of edge-case rows. All data is synthetic, including the corrupted text.

Names are sampled from a small pool, so nearly every row has some form of key collision with another.
"""

from __future__ import annotations

import random
import unicodedata

from tests.support import at

LONG_SUFFIX = "-EXTENDED" * 9
BASE_NAMES = [
    "BIL46-206084",
    "BIL47-244641",
    "BIL47-999999999",
    "BIL46-100",
    "BIL47-CÔTÉ",
    "X46-7",
    f"BIL46-5{LONG_SUFFIX}",
]
MOUNT_NAMES = [
    "MNT-A",
    "MNT-B",
    "MNT-É",
    "MNT-D",
    "MNT-前",
    "M,1",
    'M"2',
    "MNT A",
    f"MNT{LONG_SUFFIX}",
    f"MNT{LONG_SUFFIX}2",
]
OTHER_NAMES = [
    "",
    " ",
    "GEN.1",
    "GEN-1",
    "GEN1",
    "BIL46-100_CC1",
    "Z46-206084_cc2",
    "🔧" * 160,
    "\tGEN-1",
    "NULL",
    "-",
]
LOCATIONS = ["L1", "L1", "L2", "l1", "ESC", "", None, "FAR" * 10]
QUANTITIES = [
    0.0,
    0.0,
    1.0,
    2.0,
    3.0,
    5.0,
    7.0,
    12.0,
    40.0,
    0.5,
    2.75,
    -1.0,
    -0.25,
    1500.0,
    16777217.0,
    None,
]
REQUIRED_QUANTITIES = [1.0, 1.0, 2.0, 2.0, 4.0, 0.5, 0.1, 0.0, -1.0, None]
COSTS = [
    "12.5",
    "7",
    "300",
    " 9 ",
    "",
    "0",
    "$5",
    "12.5x",
    "1,249.00",
    "1.2e2",
    "NaN",
    ".75",
    "-3",
    "1",
    "4.",
    None,
]
CSV_NUMBERS = [
    "1",
    "2",
    "3.5",
    "-2.5",
    "12 ea",
    '"1,200"',
    "",
    '""',
    "\\N",
    "NULL",
    "none",
    "99999999999",
    "0.5",
]
SITES = [
    ("L1", "One", "north", "warehouse"),
    ("L2", "Two", None, "store"),
    ("ESC", None, "north", "escrow"),
    ("", None, "unknown", "escrow"),
]

# A mount that is itself an assembly, two mounts with a circular dependency, and a self-referencing base.
NESTED_RECIPES = [
    ("MNT-A", 5.0, "MNT-B", 2.0),
    ("MNT-É", 5.0, "MNT-D", 1.0),
    ("MNT-D", 5.0, "mnt-e", 1.0),
    ("X46-7", 1.0, "X46-7", 1.0),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Return generated rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def perturb_name(name: str) -> str | None:
        unaccented = "".join(
            char
            for char in unicodedata.normalize("NFD", name)
            if not unicodedata.combining(char)
        )
        variants = [
            name.lower(),
            name.title(),
            unicodedata.normalize("NFD", name),
            unaccented,
            f" {name}",
            f"{name} ",
            None,
        ]
        return name if rng.random() < 0.6 else choice(variants)

    def make_item_name() -> str | None:
        return perturb_name(choice(BASE_NAMES + MOUNT_NAMES + OTHER_NAMES))

    def make_part_name() -> str:
        kit = choice(BASE_NAMES) + choice(["_cc1", "_CC2", "_cc_3", ""])
        return (
            perturb_name(
                choice([kit, kit, choice(BASE_NAMES + MOUNT_NAMES + OTHER_NAMES)])
            )
            or ""
        )

    def make_listing() -> tuple:
        parts = [make_part_name() for _ in range(choice([1, 1, 1, 1, 2, 3, 7]))]
        counts = ["1"] * 12 + ["2", "11", "01", "0", "", "1234567890"]
        code = " ".join(f"{name}.{choice(counts)}" for name in parts)
        typo_index = rng.randrange(len(code))
        codes = [code] * 10 + [
            code[:typo_index] + code[typo_index + 1 :],
            code[:typo_index] + "x" + code[typo_index:],
            f"{code} ",
            "",
            None,
        ]
        slots = parts[:5] + [
            choice(["", "", "", None, None, make_part_name()])
            for _ in range(5 - len(parts))
        ]
        sku = choice(
            [f"SKU-{rng.randrange(90)}"] * 8
            + [f"sku-{rng.randrange(9)}", "", None, f"{LONG_SUFFIX}{choice('ab')}"]
        )
        product_line = choice(
            [
                "6112 Assembled",
                "6112 ASSEMBLED",
                "Pré-assemblé 6112",
                "7300 Assembled",
                "Parts",
                "",
                None,
            ]
        )
        return (
            sku,
            product_line,
            choice(codes),
            *slots,
            choice(["Front Damper", "Rear Kit", "", None]),
        )

    def make_recipe() -> tuple:
        components = [
            choice(
                [("", 0.0), (None, None)]
                + [(perturb_name(choice(MOUNT_NAMES)), choice(REQUIRED_QUANTITIES))] * 3
            )
            for _ in range(5)
        ]
        return (
            perturb_name(choice([*BASE_NAMES[1:], ""])),
            choice([700.0, 0.5, None]),
            *[value for component in components for value in component],
        )

    def make_stock_update(update_id: int) -> tuple:
        changed_at = at(
            days=choice([0, 1, 2, 20, 27, 28, 36, 43, 48, 49, 50, 54, 55]),
            seconds=choice([0, 0.5, 3600, 86399]),
        )
        delay = (
            at(
                seconds=choice(
                    [0, 0, 1.5, 60, 3600, 3601, 86400, 86400.5, 300000, -200000]
                )
            )
            - at()
        )
        state = (
            choice(LOCATIONS[:6]),
            choice(QUANTITIES),
            choice([1, 1, 1, 1, 2, 0, None]),
        )
        return update_id, make_item_name(), *state, changed_at, changed_at + delay

    def format_csv_field(text: str | None) -> str:
        if text is None:
            return choice(["\\N", "NULL"])
        needs_quotes = (
            "," in text or '"' in text or not text.strip() or rng.random() < 0.3
        )
        return '"{}"'.format(text.replace('"', '""')) if needs_quotes else text

    def make_csv_lines(records: list[list[str]]) -> list[tuple]:
        file_names = ["a.csv", "_b 1%.csv", "é/c.csv"]
        ragged_records = [
            choice([fields] * 6 + [fields[: rng.randint(1, 4)], [*fields, "surplus"]])
            for fields in records
        ]
        data_lines = [
            (choice(file_names), i + 2, ",".join(fields))
            for i, fields in enumerate(ragged_records)
        ]
        return data_lines + [
            (name, 1, "Item,Location") for name in [*file_names, "header only.csv"]
        ]

    def add_duplicates_and_shuffle(rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows_with_duplicates, len(rows_with_duplicates))

    def make_inventory_row() -> tuple:
        return (
            make_item_name(),
            choice(LOCATIONS),
            choice(QUANTITIES),
            choice([1, 1, 1, 1, 2, 0, -1, None]),
        )

    def make_product() -> tuple:
        return (
            make_item_name(),
            choice(COSTS),
            choice(["Damper", None]),
            choice(["a\nb", None]),
            choice([2.0, 0.0, None]),
        )

    def make_recipe_sheet_record() -> list[str]:
        return [
            choice(CSV_NUMBERS) if i % 2 else format_csv_field(value)
            for i, value in enumerate(make_recipe())
        ]

    def make_stock_export_record() -> list[str]:
        return [
            format_csv_field(make_item_name()),
            format_csv_field(choice(LOCATIONS)),
            format_csv_field('Rack 4, 12" tray'),
            "",
            choice(CSV_NUMBERS),
        ]

    def make_product_change(change_id: int) -> tuple:
        return (
            change_id,
            make_item_name(),
            choice(COSTS),
            rng.random() < 0.3,
            at(days=choice([1, 2, 28, 49])),
        )

    offer_skus = ["", *[f"SKU-{i}" for i in range(40, 100)]]
    return {
        "inventory": add_duplicates_and_shuffle(
            [make_inventory_row() for _ in range(80)]
        ),
        "products": add_duplicates_and_shuffle([make_product() for _ in range(45)]),
        "listings": add_duplicates_and_shuffle([make_listing() for _ in range(250)]),
        "recipes": add_duplicates_and_shuffle(
            [make_recipe() for _ in range(10)] + NESTED_RECIPES
        ),
        "stock_export_lines": make_csv_lines(
            [make_stock_export_record() for _ in range(50)]
        ),
        "recipe_sheet_lines": make_csv_lines(
            [make_recipe_sheet_record() for _ in range(10)]
        ),
        "stock_updates": add_duplicates_and_shuffle(
            [make_stock_update(update_id) for update_id in range(600)]
        ),
        "product_changes": add_duplicates_and_shuffle(
            [make_product_change(change_id) for change_id in range(30)]
        ),
        "channel_offers": [
            (sku, choice(QUANTITIES), at(days=-1)) for sku in offer_skus
        ],
        "stock_locations": SITES,
    }
