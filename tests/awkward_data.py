"""Small tables covering the edge cases their schemas allow. All values, including malformed ones, are synthetic."""

import random
from datetime import date, timedelta

FIRST_DAY = date(2025, 11, 12)

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    " ",
    "pending",
    "2025-02-30 10:00:00",
    "2025-11-20 24:00:00",
    "2025-11-20 10:00:60",
    "0000-01-01 00:00:00",
    "2025-11-20T10:00:00",
    "2025-11-20 10:00:00\n",
    " 2025-11-20 10:00:00",
    "2025-11-20 10:00:00.5",
    "2025-11-2 10:00:00",
    "٢٠٢٥-11-20 10:00:00",
    "2025-11-20",
    "20/11/2025 10:15",
    "31/11/2025 10:15",
    # Valid timestamps: New York's DST gap and overlap, then four at the boundaries of the saved date filter.
    "2025-03-09 02:30:00",
    "2025-11-02 01:30:00",
    "2025-11-14 23:59:59",
    "2025-11-15 00:00:00",
    "2025-12-15 23:59:59",
    "2025-12-16 00:00:00",
]

STORES = [
    ("S1", "Arden", "App", "Own"),
    ("S2", "Arden", "Web", "Own"),
    ("S3", "Arden", "Web", "3PL"),
    ("S4", "Arden", "App", "3PL"),
    ("S5", "Brémont", "App", "Own"),
    ("S6", "Brémont", "All", "Own"),
]

ALIASES = [
    ("arden", "Arden"),
    ("ardn", "Arden"),
    ("brémont", "Brémont"),
    ("cv", "Corve"),
]

PRODUCTS = [
    ("P1", "Toys", 'Say "hi",\nthere', "0.25", "0.10", "0.05", "New"),
    ("P2", "Toys", None, "30.00", "20.00", "0.05", "New"),
    ("P3", "Toys", "", "10.05", None, "0.05", "Regular"),
    ("P4", "Tools", "b", "40.00", "40.00", "0.05", "Regular"),
    ("P5", "Tools", "b", "12.00", "12.01", "0.05", "Regular"),
    ("P6", "tools", "b", "19.99", None, "0.05", "Regular"),
    ("P7", None, "b", "8.00", "-1.00", "0.00", "Regular"),
    ("P8", None, "b", "5.55", "9.00", "0.05", "Regular"),
    ("P9", "All", "b", "0.00", "0.00", "0.05", "Regular"),
    ("NA", "overall", "b", "100.00", "15.00", "0.05", "Regular"),
]

EXPORT_FILES = {
    ("north", "sales.csv"): ["sale_id,revenue_aed", "1,99"],
    ("north", "data/clean/sales_clean.csv"): [
        'sale_id,"store_name",quantity,unit_price,price,sale_date,store_name',
        '1,"Quay, ""East""",2,3.50,9,2025-11-20 10:00:00,second',
        '1,"Quay, ""East""",2,3.50,9,2025-11-20 10:00:00,second',
        '007, padded ,2.5,-4,"1,5",2025-02-30 10:00:00,',
        '99999999999999999999,5" shelf,3000000000,1e3,.5,NA,x',
        '-3,"",N/A,"NaN",null,2025-03-09 02:30:00,x',
        "",
        " ",
        '2,"unclosed,1,1,1,x,y',
        '2,"closed"early,1,1,1,x,y',
        "2,few",
        "2,many,1,1,1,x,y,z",
        'sale_id,"store_name",quantity,unit_price,price,sale_date,store_name',
        '5,"' + 'long ""text"", ' * 3000 + '",1,1,1,x,y',
    ],
    ("süd + 50%", "clean_sales.csv"): [
        "price,quantity,gross_profit_aed",
        "2.25,4,1.10",
        "two,4,-0.10",
        "1,1,",
    ],
    ("header only", "sales_clean.csv"): ["sale_id,unit_price,quantity"],
    ("header only", "sales.csv"): ["revenue_aed", "5"],
    ("001", "sales.csv"): ["remark", " ", "12", "NA"],
    ("", "sales.csv"): ["unit_price,channel,product_id", "3,App,K1"],
    ("stray", "_old=1.txt"): ["sale_id,revenue_aed", "1,2"],
}


def _date_at_offset(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def _random_timestamp(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    return f"{_date_at_offset(rng.randrange(20))} {rng.choice(['09:00:00', '09:00:59', '17:45:30'])}"


def _generate_orders(rng: random.Random) -> list[tuple]:
    product_ids = [product[0] for product in PRODUCTS] + ["P2"] * 5 + ["p2", "ghost"]
    statuses = ["Paid"] * 12 + [
        "Failed",
        "Refunded",
        " paid ",
        "PAID",
        "\tPaid",
        "REFUNDED",
        "",
        None,
    ]
    cities = [
        "Arden",
        "Brémont",
        "BRÉMONT",
        "Bremont",
        " ardn ",
        "Corve",
        "cv",
        "",
        " ",
        "NA",
        'a,"b"\r\nc\\',
        None,
    ]
    return [
        (
            row_id,
            "hot" if rng.random() < 0.33 else f"O{rng.randrange(500)}",
            _random_timestamp(rng),
            rng.choice(product_ids),
            rng.choice(["S1", "S1", "S2", "S3", "S4", "S5", "S6", "nowhere"]),
            rng.choice([1, 1, 2, 3, 5, 12, 13, 30, 0, -1]),
            rng.choice(
                [
                    "0.00",
                    "0.13",
                    "0.50",
                    "0.51",
                    "7.96",
                    "9.50",
                    "27.00",
                    "29.85",
                    "60.00",
                    "60.01",
                    "-2.00",
                ]
            ),
            rng.choice([None, "0.00", "0.00", "10.00", "12.34", "50.00", "100.00"]),
            rng.choice(statuses),
            rng.choice([0] * 8 + [1, 2]),
            rng.choice(cities),
            _date_at_offset(rng.choice([3, 8, 9, 15, 21])),
        )
        for row_id in rng.sample(range(-200, 2000), 1100)
    ]


def _generate_snapshots(rng: random.Random) -> list[tuple]:
    rows = [
        (
            _date_at_offset(offset),
            product,
            store,
            (
                9999
                if (product, store) == ("P1", "S1")
                else rng.choice([None, -4, 0, 0, 0, 3, 5, 8, 12, 9998, 9999])
            ),
            rng.choice([5, 5, 5, 8]),
            rng.choice([1, 2, 2, 2]),
        )
        for product in ("P1", "P2", "P3", "P4", "P7", "NA", "ghost")
        for store in ("S1", "S2", "S3", "S4", "S5", "nowhere")
        for offset in range(rng.randrange(1, 6), rng.randrange(10, 18))
        if rng.random() < 0.85
    ]
    rows += rng.choices(rows, k=30) + [rows[40]] * 200
    rng.shuffle(rows)
    return rows


def _generate_campaigns(rng: random.Random) -> list[tuple]:
    start_offsets = [rng.choice([4, 6, 10, 50, 50, 53]) for _ in range(24)]
    return [
        (
            f"C{i}",
            _date_at_offset(start),
            _date_at_offset(start + rng.choice([-2, 0, 3, 9, 60])),
            rng.choice(["All", "All", "Arden", "Brémont", "Corve"]),
            rng.choice(["All", "All", "App", "Web"]),
            rng.choice(["All", "All", "All", "Toys", "Tools", "Hats"]),
            rng.choice(["5.00", "20.00", "20.00", "12.34"]),
            rng.choice(["0.00", "25.00", "5000.00"]),
        )
        for i, start in enumerate(start_offsets)
    ]


def _generate_catalog(rng: random.Random) -> list[tuple]:
    names = [
        None,
        "",
        "NA",
        " Tea ",
        "TEA",
        "Ａ",
        "😀",
        'Say "hi",\r\nback\\slash',
        "x" * 5000,
    ]
    barcodes = [
        None,
        "",
        "0036000291452",
        "36000291452",
        "036000291453",
        "12",
        "40063813339 1",
        "4006381333931\n",
    ]
    return [
        (
            rng.choice([None, *[f"K{i}" for i in range(40)]]),
            (
                rng.choice(barcodes)
                if rng.random() < 0.3
                else str(10**12 + rng.randrange(150))
            ),
            rng.choice(names) if rng.random() < 0.3 else f"Name {rng.randrange(150)}",
            rng.choice([None, "null", "#1"]),
            rng.choice([None, "N/A", " "]),
            rng.choice(["Larder", "Larder", "Larder", "LARDER", "All", "", None]),
            rng.choice(
                [
                    None,
                    "-5.00",
                    "0.00",
                    "1.00",
                    "2.00",
                    "2.00",
                    "2.01",
                    "3.00",
                    "4.00",
                    "900.00",
                ]
            ),
            rng.choice([None, "1.00"]),
            rng.choice([None, "0.05"]),
            rng.choice([None, "New"]),
        )
        for _ in range(90)
    ]


def _generate_sale_lines(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.choice([None, 7, 7, 7, *rng.sample(range(120), 6)]),
            _random_timestamp(rng),
            rng.choice(
                [None, "", "K1", "K1", *[f"K{rng.randrange(45)}" for _ in range(6)]]
            ),
            rng.choice(
                ["Lantern Quay"] * 4
                + ["lantern quay", "Lantern Quay ", "All", "", "Ａ", "😀", None]
            ),
            rng.choice(["App", "App", "App", "app", "Web", "All", None]),
            rng.choice([None, -2, 0, 1, 1, 2, 100]),
            rng.choice([None, "0.00", "2.50", "2.50", "1234.56"]),
            rng.choice([None, "-900.25", "1.00"]),
            rng.choice([None, "0.0000", "0.1234", "0.3000"]),
        )
        for _ in range(900)
    ]
    return rows + rows[:25]


def _generate_stock_rows(rng: random.Random) -> list[tuple]:
    return [
        ("K1", "Only nulls", "Only nulls", None),
        ("K1", "Ａ", "Write-offs", -70),
    ] + [
        (
            rng.choice([None, "K1", "K2"]),
            rng.choice([None, "Quay", "quay", "😀"]),
            rng.choice([None, "Larder", "larder", ""]),
            rng.choice([None, -3, 0, 5, 2_000_000_000]),
        )
        for _ in range(80)
    ]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all ten tables, keyed by table name."""
    rng = random.Random(seed)
    lines = [
        (*file, line_no, text)
        for file, texts in EXPORT_FILES.items()
        for line_no, text in enumerate(texts, 1)
    ]
    return {
        "stores": STORES,
        "city_aliases": ALIASES,
        "products_raw": PRODUCTS,
        "sales_raw": _generate_orders(rng),
        "inventory_snapshot": _generate_snapshots(rng),
        "campaign_plan": _generate_campaigns(rng),
        "report_products": _generate_catalog(rng),
        "report_sales": _generate_sale_lines(rng),
        "report_inventory": _generate_stock_rows(rng),
        "sales_csv_lines": rng.sample(lines, len(lines)),
    }
