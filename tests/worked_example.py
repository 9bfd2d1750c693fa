"""A small synthetic shop dataset with a hand-calculated expected feed. Each row exercises one business rule."""

PRODUCTS = [
    ("BIL47-100001", "500"),
    ("BIL47-100002", "450"),
    ("BIL47-100003", "400"),
    ("BIL47-100004", "300"),
    ("BIL46-206084", "600.5"),
    ("BIL47-999999999", "1"),
    ("BIL47-100001_CC9", "10"),
    ("MNT-A", "20"),
    ("MNT-B", "12.5x"),
    ("MNT-C", ""),
    ("MNT-N", "$5"),
    ("GEN 1-X", None),
    ("GEN-2", "8"),
    (" GEN-3", "3"),
    (None, "9"),
]

INVENTORY = [
    ("BIL47-100001", "L1", 10, 1),
    ("BIL47-100002", "L1", 1500, 1),
    ("BIL47-100003", "L1", 5, 1),
    ("BIL47-100004", "L1", 20, 1),
    ("BIL46-206084", "L1", 9, 1),
    ("BIL47-999999999", "L1", 8, 1),
    ("BIL47-100001_CC9", "L1", 50, 1),
    ("mnt-a", "L1", 7, 1),
    ("MNT-B", "L1", 5, 1),
    ("MNT-B", "L2", 100, 0),
    ("MNT-C", None, 6, 2),
    ("MNT-N", "L1", -1, 1),
    ("GEN 1-X", "L1", 30, None),
    ("GEN-2", "L1", 3, 1),
    ("GEN-2", "L2", 4, 1),
    (" GEN-3", "L1", None, 1),
    ("ORPHAN", "L1", 11, 1),
    (None, "L1", 2, 1),
]

RECIPES = [
    ("BIL47-100001", 700, "MNT-A", 2, "MNT-C", 1, "", 0, "MNT-B", 2, "", 0),
    ("BIL46-206084", 800, "MNT-C", 1, "", 0, "", 0, "mnt-c", 1, "", 0),
    ("BIL47-100003", None, None, None, None, None, "MNT-N", 2, None, None, None, None),
    ("BIL47-100004", 650, "", 0, None, 1, "", 0, "", 0, "MNT-B", 2),
]

LISTINGS = [
    ("K1", "6112 Assembled", "BIL47-100001_cc1.1", "BIL47-100001_cc1"),
    ("K2", "ASSEM 6112", "BIL47-100001_cc2.1", "", "BIL47-100001_cc2"),
    ("K3", "6112 Assembled", "BIL46-206084_cc1.1", "", "", "BIL46-206084_cc1"),
    ("K4", "6112 Assembled", "BIL47-100002_cc1.1", "", "", "", "BIL47-100002_cc1"),
    ("K5", "6112 Assembled", "BIL47-100003_cc1.1", "", "", "", "", "BIL47-100003_cc1"),
    ("K6", "6112 Assembled", "BIL47-999999999_cc1.1", "BIL47-999999999_cc1"),
    ("K7", "6112 Assembled", "BIL47-100004_cc1.1", "BIL47-100004_cc1"),
    ("K8", "5100 Assembled", "BIL47-100001_cc9.1", "BIL47-100001_cc9"),
    (
        "B1",
        "6112 Assembled",
        "MNT-A.2 BIL47-100001_cc1.1",
        "bil47-100001_cc1",
        "MNT-A",
        "BIL47-100002",
    ),
    ("P1", "Parts", "BIL46-206084.1"),
    ("P2", "Parts", "BIL47-100002.1"),
    ("P3", "Parts", "gen-2.1"),
    ("P4", None, "GEN-3.1"),
    ("P5", "Parts", "ORPHAN.1"),
    ("P6", "Parts", "MNT-A.1"),
    ("X1", "Parts", "MNT-A.2"),
    ("X2", "Parts", "MNT-A.11"),
    ("X3", "Parts", None),
]

TABLES = {
    "products": PRODUCTS,
    "inventory": INVENTORY,
    "recipes": RECIPES,
    "listings": LISTINGS,
}

EXPECTED_BUILDABLE = [
    (
        "BIL47-100001_cc1",
        700,
        5,
    ),  # 7 / 2 and 5 / 2 are each floored before they are added
    (
        "BIL47-100001_cc2",
        700,
        5,
    ),  # components shared with the kit above count in full for both kits
    ("BIL46-206084_cc1", 800, 6),  # the primary and backup mounts are the same item
    (
        "BIL47-100002_cc1",
        0,
        999,
    ),  # no recipe, so the default for unused slots sets the limit
    ("BIL47-100003_cc1", 0, -1),  # the mount is oversold (negative stock)
    ("BIL47-100004_cc1", 650, 2),  # built from a backup mount only
    ("BIL47-999999999_cc1", 0, 0),  # on hold
    (
        "BIL47-100002",
        0,
        0,
    ),  # a base product in a bundle slot has no kit suffix, so no base is resolved
]

EXPECTED_FEED = [
    ("K1", "BIL47-100001_cc1", 5, 0),
    ("K2", "BIL47-100001_cc2", 5, 0),
    ("K3", "BIL46-206084_cc1", 4, 0),  # capped
    ("K4", "BIL47-100002_cc1", 999, 0),
    ("K5", "BIL47-100003_cc1", -1, 0),
    ("K6", "BIL47-999999999_cc1", 0, 0),
    ("K7", "BIL47-100004_cc1", 2, 0),
    ("K8", "", 0, 0),  # not an assembled product line, and its product is a legacy kit
    ("P1", "BIL46-206084", 0, 0),  # withheld
    (
        "P2",
        "BIL47-100002",
        1500,
        0,
    ),  # on-hand stock is used instead of the kit with the same name
    ("P3", "GEN-2", 4, 0),  # the maximum across the two locations, not their sum
    ("P4", "GEN-3", 0, 0),  # matches after the product name is trimmed
    ("P5", "", 0, 0),  # inventory row with no matching product
    ("P6", "MNT-A", 7, 0),  # matches inventory case-insensitively
]
