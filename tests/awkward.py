"""Synthetic price paid data with as much skew and dirty data as the input schemas allow.

One address accounts for a third of the sales, many on the same date. One row is duplicated hundreds
of times, and null, empty and inconsistently cased values appear in every column that allows them.
"""

import random
from datetime import date, timedelta
from pathlib import Path

from tests.builders import (
    change,
    csv_line,
    document,
    make_html_table,
    make_index_record,
    make_sale,
    write_tables,
)

_AREAS = [
    ("LS", "Leeds", "England"),
    ("M", "Manton", "ENGLAND"),
    ("CF", "Cardon", "Wales"),
]
_POSTCODES = [
    "LS1 1AA",
    "LS2 2BB",
    "ls1 1aa",
    "M1 1AA",
    "CF1 1AA",
    "CF11AA",
    "ZZ9 9ZZ",
    "",
    "L",
]
_DIRTY_VALUES = {
    "price": [None, 0, -5, 10_000, 10_001, 2**40],
    "transfer_date": [None, "2014-01-31", "2015-02-28 13:05"],
    "postcode": [None, *_POSTCODES],
    "property_type": [None, "", "X", "O", "f"],
    "new_build": [None, "", "y", "Y"],
    "tenure": [None, "l", "U"],
    "saon": [None, " ", "FLAT É", 'THE "OLD", MILL\\'],
    "street": ["", "MILL LN", "Mill Lane", "MIL LANE"],
    "town_city": ["", "Teston", None],
    "district": ["", None, "FAR NORTH"],
    "ppd_category": [None, "", "a", "b"],
}


def write_edge_case_tables(output_dir: Path, seed: int = 0, copies: int = 400) -> str:
    """Write all seven input tables, repeating one sale ``copies`` times, and return the directory."""
    rng = random.Random(seed)
    sales = [_random_sale(rng, home=rng.randrange(1, 200)) for _ in range(900)]
    sales += [
        _random_sale(rng, home=0, years=(2008, 2011, 2014, 2016, 2018))
        for _ in range(300)
    ]
    sales += [
        _random_sale(rng, home=0) | {"transfer_date": "2016-06-30"} for _ in range(200)
    ]
    sales += [_random_sale(rng, home=7)] * copies + rng.sample(sales, 80)
    rng.shuffle(sales)

    changes = []
    for change_id in range(200):
        row = _random_sale(rng, home=rng.randrange(40))
        if rng.random() < 0.6:
            row["transaction_id"] = rng.choice(sales + changes * 20)["transaction_id"]
        status = rng.choice([*"AAACCCDDacd", "X", " A", None])
        changes.append(change(change_id, rng.randint(1, 4), status, row))

    lines = [
        csv_line(row)[: rng.choice([None] * 6 + [0, 40, 41])] for row in sales[:200]
    ]
    months = [
        date(year, month, 1) for year in range(2007, 2020) for month in range(1, 13)
    ]
    return write_tables(
        output_dir,
        price_paid=sales,
        price_paid_updates=changes + rng.sample(changes, 20),
        price_paid_csv=[
            (n, f"delivery-{n % 3}.csv", line) for n, line in enumerate(lines)
        ],
        hpi_monthly=[
            (month, region, *(_random_index_level(rng, month) for _ in range(6)))
            for region in ("england", "wales", "unknown")
            for month in months
            if rng.random() < 0.95
        ],
        postcode_areas=[*_AREAS, ("ZZ", None, None)],
        hpi_payloads=[
            document(n, 1 + n % 3, _random_records(rng, months)) for n in range(12)
        ],
        postcode_pages=[
            document(
                1,
                1,
                make_html_table(
                    ["Postcode Area", "Postcode Area Name", "Country"], *_AREAS
                ),
            ),
            document(
                2,
                2,
                make_html_table(
                    ["COUNTRY", "postcode area"], ["x", "ZZ"], ["Wales", "zz"]
                ),
            ),
            document(3, 3, None),
        ],
    )


def _random_sale(rng: random.Random, home: int, years=range(2006, 2022)) -> dict:
    transfer_date = date(rng.choice(years), 1, 1) + timedelta(rng.randrange(200))
    row = make_sale(
        rng.choice("AAB"),
        transfer_date.isoformat(),
        rng.randrange(40, 200) * 1_000,
        transaction_id=f"{{{rng.getrandbits(64):016X}}}",
        paon=str(home % 50),
        postcode=_POSTCODES[home % 5],
        street=f"MILL LANE {home // 50}",
        district=("NORTH", "SOUTH END")[home % 2],
        property_type="DSTF"[home % 4],
    )
    return row | {
        name: rng.choice(values)
        for name, values in _DIRTY_VALUES.items()
        if rng.random() < 0.03
    }


def _random_index_level(rng: random.Random, month: date) -> float | None:
    return rng.choices(
        [100 + 4 * (month.year - 2007) + rng.random(), None, 0.0], [30, 1, 1]
    )[0]


def _random_records(rng: random.Random, months: list[date]) -> list[dict]:
    return [
        make_index_record(
            rng.choice(["england", "north", "south-end", "alderland"]),
            month.strftime("%Y-%m"),
            rng.choice([100, 101, None]),
            **{
                name: _random_index_level(rng, month)
                for name in ("Detached", "Terraced", "NewBuild")
            },
        )
        for month in rng.choices(months, k=80)
    ]
