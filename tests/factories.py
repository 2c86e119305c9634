"""Test data factories. All names, codes and data quality issues are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dueline.sources.schemas import TABLES

Tables = dict[str, list[tuple]]

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def october(day: int) -> date:
    return date(2025, 10, 1) + timedelta(days=day - 1)


def write_parquet(tables: Tables, output_dir: Path) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in TABLES[name].types.items()
            }
        )
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def workshop() -> Tables:
    """Return a dataset small enough to verify by hand.

    Each of the three candidate dates is selected once, and SO4 has no matching route.
    """
    return {
        "master_plant": [(1, "P1", "Plant One", 1)],
        "master_ccr": [
            (1, "CUT", "Cutting", 100, 8, 30, 60, 0.5, 1, 1, 1),
            (2, "WELD", "Welding", 100, 8, 30, 60, 0.25, 1, 1, 1),
            (3, "PAINT", "Painting", 100, 8, 30, 60, 0.75, 1, 1, 1),
        ],
        "master_item": [("A", 10), ("B", 20), ("S", 30), ("T", 20)],
        "map_ccr_itemtype": [
            (10, 1, 2),
            (10, 2, 4),
            (20, 1, 1),
            (30, 2, 2),
            (30, 3, 1),
        ],
        "route_details": [(100, 1), (100, 2), (200, 1)],
        "order_data": [
            ("SO1", "A", 2880, 1, 100, 1),
            ("SO2", "B", 4320, 1, 200, 1),
            ("SO3", "A", 5760, 1, 100, 1),
            ("SO4", "B", 100, 1, 999, 1),
        ],
        "sequenced_orders": [
            ("SO1", "A", "20-10-2025", 1, 1, 10, None),
            ("SO2", "B", "30-11-2025", 2, 1, 20, None),
            ("SO3", "A", None, 3, 1, 30, None),
            ("SO4", "B", "01-11-2025", 4, 1, 40, None),
        ],
        "fol_data": [(1, 1), (2, 3)],
        "item_master_plant": [
            ("P1", "Plant One", "A", 5, 4),
            ("P1", "Plant One", "B", 1, 2),
        ],
        "order_allocation": [
            ("SO1", "A", "P1", 1440),
            ("SO2", "B", "P1", 2880),
            ("SO3", "A", "P1", 5760),
        ],
        "component_allocation": [
            ("SO1", "S", "P1", "A", 720),
            ("SO2", "T", "P1", "B", 720),
            ("SO3", "S", "P1", "A", 5760),
        ],
    }


def awkward(seed: int = 7, n_orders: int = 70) -> Tables:
    """Generate tables with nulls, padding, duplicates, ties, negative quantities, cycles and one skewed order key.

    Touch times are powers of two, so floating-point sums are exact and rounding cannot break ties.
    """
    rng = random.Random(seed)
    pick = rng.choice

    def maybe_replace(default, *anomalies, rate=0.05):
        return pick(anomalies) if rng.random() < rate else default

    def add_noise(text):
        return maybe_replace(
            text,
            f" {text}\t",
            f"\u3000{text}\xa0",
            f"{text}\n",
            text.lower(),
            "N/A",
            " None ",
            None,
        )

    def with_duplicates(rows):
        all_rows = rows + [row for row in rows if rng.random() < 0.12]
        return rng.sample(all_rows, len(all_rows))

    plants = {1: "P1", 2: "P2", 3: "P2", 4: None}
    finished_goods = [
        *(f"FG-{i}" for i in range(7)),
        'FG "x", \\y\nz',
        "FG-\uff21",
        "FG-\U0001f527",
        "007",
    ]
    components = [f"SF-{i}" for i in range(8)]
    resource_codes = [
        "CUT",
        "WELD",
        "WELD",
        "PAINT",
        None,
        " OVEN ",
        "PRESS",
        "LATHE",
        "IDLE",
    ]
    resource_ids = [-3, *range(2, len(resource_codes) + 1)]
    requested_dates = [
        "20-10-2025",
        "3/11/2025",
        "2025-12-24",
        "1-10-2025 7:05",
        " 15-11-2025 23:59:59\n",
        "09-09-2025",
        "01-01-2099",
        "02-03-0999",
        "31-02-2025",
        "20-10-2025 24:00",
        "2025-1-5",
        "asap",
        "NaT",
        None,
    ]
    tables = {name: [] for name in TABLES}
    tables["master_plant"] = [
        (plant_id, code, f"Plant {plant_id}", pick([0, 1, None]))
        for plant_id, code in plants.items()
    ]
    for resource_id, code in zip(resource_ids, resource_codes):
        horizons = pick([2, 9, 30, None]), pick([4, 20, 60, None])
        location = pick([1, 1, 2, None]), pick([1, 2, None]), pick([1, 2, 3, None])
        residual = pick([0, 0.25, 0.5, None])
        capacity = pick([480, 960, 0, None])
        tables["master_ccr"].append(
            (
                resource_id,
                code,
                'A, "b"\nc',
                capacity,
                8,
                *horizons,
                residual,
                *location,
            )
        )
        for item_type in range(1, 5):
            touch_time = maybe_replace(
                pick([0.25, 0.5, 1, 2]),
                0,
                None,
                float("nan"),
                rate=0.3 if resource_id > 6 else 0,
            )
            tables["map_ccr_itemtype"].append((item_type, resource_id, touch_time))
    tables["map_ccr_itemtype"] += [(1, 2, 4), (None, 2, 1), (2, None, 1), (5, 99, 1)]
    tables["fol_data"] = [
        (-3, 1),
        (2, 1),
        (2, 2.5),
        (3, 1),
        (4, -0.5),
        (5, 0),
        (6, 3),
        (8, None),
        (99, 1),
        (None, 1),
    ]
    tables["route_details"] = [
        (route, pick(resource_ids[:-1]))
        for route in range(1, 9)
        for _ in range(pick([1, 2, 3]))
    ]
    tables["route_details"] += [(9, 99), (None, 2), (1, None)]
    tables["master_item"] = [
        (item, pick([1, 2, 3, 4])) for item in finished_goods + components
    ]
    tables["master_item"] += [
        ("FG-1", 4),
        ("SF-1", 5),
        ("BOUGHT", 5),
        ("UNTYPED", None),
        (None, 1),
    ]
    for item in finished_goods + components:
        for plant in rng.choices(["P1", "P2"], k=3):
            buffers = (
                maybe_replace(
                    pick([0, 1, 2.5, 7, 12]), None, -2, 9e7, float("inf"), rate=0.12
                )
                for _ in range(2)
            )
            tables["item_master_plant"].append(
                (add_noise(plant), "Works", add_noise(item), *buffers)
            )

    row_no = -20
    start = datetime(2025, 9, 15, tzinfo=timezone.utc)
    for i in range(n_orders):
        order = "SO-HOT" if i % 9 == 4 else f"SO-{i}"
        # Errors that null out a queue are limited to the last orders, so most of each queue stays non-null.
        error_rate = 0.3 if i > 0.85 * n_orders else 0
        for _ in range(pick([1, 1, 1, 2, 3])):
            item, plant = maybe_replace(
                pick(finished_goods), "BOUGHT", "UNTYPED", "UNKNOWN", rate=error_rate
            ), pick([1, 1, 2, 3])
            quantity = maybe_replace(pick([90, 180, 360, 720]), 0, -90, rate=0.15)
            route = maybe_replace(pick(range(1, 9)), 9, 77, None)
            tables["order_data"].append(
                (
                    order,
                    item,
                    maybe_replace(quantity, None, rate=error_rate),
                    plant,
                    route,
                    2,
                )
            )
            for _ in range(maybe_replace(pick([1, 1, 2]), 0, rate=error_rate)):
                remaining = maybe_replace(
                    pick([quantity, quantity, 45]), None, rate=error_rate
                )
                tables["order_allocation"].append(
                    (order, f"{item} ", plants[plant], remaining)
                )
            for _ in range(pick([1, 1, 1, 1, 2])):
                row_no += pick([1, 1, 50])
                hours = 11 * i - maybe_replace(0, 24, 35, 400, rate=0.2)
                entered_at = start + timedelta(hours=hours, microseconds=pick([0, 7]))
                line_key = maybe_replace(
                    (f"\t{order}", item), (None, item), (order, "null"), rate=error_rate
                )
                rank = maybe_replace(i // 2, None, 1, 99, rate=0.2)
                sequence_fields = (
                    pick(requested_dates),
                    rank,
                    maybe_replace(plant, 4, 9, None, rate=error_rate),
                    row_no,
                    maybe_replace(entered_at, None),
                )
                tables["sequenced_orders"].append((*line_key, *sequence_fields))
            bom_items = [item]
            for _ in range(pick([0, 2, 3, 5]) if order != "SO-HOT" else 1):
                component = maybe_replace(pick(components), item, "UNKNOWN")
                allocation_key = (
                    add_noise(order),
                    add_noise(component),
                    add_noise(plants[plant]),
                    add_noise(pick(bom_items[-2:])),
                )
                tables["component_allocation"].append(
                    (
                        *allocation_key,
                        maybe_replace(pick([15, 30, 60]), None, -15, rate=0.1),
                    )
                )
                bom_items.append(component)
    tables["order_data"] += [
        (None, "FG-1", 5, 1, 1, 2),
        ("SO-1", None, 5, 1, 2, 2),
        ("SO-UNSENT", "FG-2", 5, 1, 3, 2),
    ]
    tables["order_allocation"] += [
        (None, "FG-1", "P1", 5),
        ("SO-GONE", "FG-1", "P9", 5),
        ("SO-1", "FG-1", None, 5),
    ]
    unique_key_tables = ("master_plant", "master_ccr", "sequenced_orders")
    return {
        name: (
            rng.sample(rows, len(rows))
            if name in unique_key_tables
            else with_duplicates(rows)
        )
        for name, rows in tables.items()
    }
