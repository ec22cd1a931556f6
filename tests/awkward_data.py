"""Generate small edge-case tables with ties, nulls, whitespace padding and unparseable values.

All data is synthetic, including the names, the contact details and the deliberately corrupted files.
Values are drawn from short lists to force key collisions and tied amounts.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.checkpoints import LOAD_STATE
from tillhouse.sources.feeds import FEEDS, SALES_FEED
from tillhouse.sources.landed import FILE_SCHEMA
from tillhouse.warehouse import schema
from tillhouse.warehouse.run_log import LOAD_RUNS

Records = list[dict]

WAREHOUSE_TABLES = (
    schema.DIM_PRODUCTS,
    schema.DIM_CUSTOMERS,
    schema.DIM_STORES,
    schema.FCT_SALES,
    schema.FCT_SNAPSHOTS,
    LOAD_STATE,
    LOAD_RUNS,
)
SCHEMAS = {
    **{feed.table: feed.schema for feed in FEEDS},
    **{table.name: table.opening_schema or table.schema for table in WAREHOUSE_TABLES},
    "landed_files": {"source_name": "string", **FILE_SCHEMA},
}
ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(8,2)": pa.decimal128(8, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}

CHECKPOINT = datetime(2025, 3, 31, 22)
STORES = ["S1", "S2", "S3", "S4", "S5", "s1", "ALL", ""]
PRODUCTS = [
    *(f"P{i}" for i in range(30)),
    "p1",
    "",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
]
CUSTOMERS = [*(f"C{i}" for i in range(40)), " C1", ""]
NAMES = [
    "o'k-3d",
    "  ÉCLAIR  au café ",
    "чай зелёный",
    "",
    " ",
    "a_b c.d",
    "茶x茶y",
    "McDONALD",
    "long " * 600,
]
WHITESPACE_CHARS = [
    " ",
    "\t",
    "\n",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{NEXT LINE}",
]
EDGE_CASE_NUMBERS = [
    "0",
    "-1",
    "-0.5",
    ".5",
    "2.",
    "+2",
    "1e1",
    "1E-3",
    "1.005",
    "2.345",
    "0.004",
    "999999.995",
    "1e9",
]
INVALID_NUMBERS = [
    "12,50",
    "5d",
    "1f",
    "NaN",
    "inf",
    "0x10",
    "1_0",
    "1 0",
    ".",
    "e5",
    "\N{ARABIC-INDIC DIGIT TWO}",
]
INVALID_TIMESTAMPS = [
    "2025-02-30T10:00:00",
    "21/08/2025",
    "2025",
    "2025-4-1",
    "2025-04-01T24:00:00",
    "2025-04-01 10:00",
    "x",
]
AMOUNTS = [
    "0",
    "0.01",
    "0.05",
    "1.00",
    "1.01",
    "2.50",
    "10.00",
    "-2.50",
    "-10.00",
    "999.99",
    "1000.00",
    "25000.00",
]
MALFORMED_DOCUMENTS = [
    None,
    "",
    "<html>502</html>",
    '{"error": "busy"}',
    "7",
    "null",
    "[] []",
    '{"items": {}}',
]


def write_table(path: Path, table_name: str, rows: Records) -> None:
    arrow_schema = pa.schema(
        {
            column: ARROW_TYPES[sql_type]
            for column, sql_type in SCHEMAS[table_name].items()
        }
    )
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), path)


def write_tables(folder: Path, **tables: Records) -> str:
    """Write all source and initial warehouse tables. Omitted tables are empty and missing fields are null."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, Records]:
    factory = RecordFactory(seed)
    return {
        "sales_feed": factory.feed(factory.sale, 900),
        "product_feed": factory.feed(factory.product, 150),
        "inventory_feed": factory.feed(factory.count, 600),
        "crm_customers": [
            factory.crm_row(f"{pad}C{i}")
            for i in range(25, 60)
            for pad in ("", " ", "\t")
        ],
        "landed_files": factory.landed_files(),
        "fct_sales": [factory.stored_sale(i) for i in range(900)],
        "fct_inventory_snapshots": [factory.snapshot(i) for i in range(800)],
        "dim_products": [
            factory.stored_product(i, product_id)
            for i, product_id in enumerate(PRODUCTS[3:])
        ],
        "dim_customers": [factory.stored_customer(i) for i in range(35)],
        "dim_stores": [
            factory.store(i, store_id)
            for i, store_id in enumerate(["S1", "S2", "S3", "ALL", "S9"])
        ],
        "load_state": [
            {"source_name": "sales_csv", "last_extracted_at": CHECKPOINT},
            {"source_name": "inventory_api", "last_extracted_at": CHECKPOINT},
            {"source_name": "products_json", "last_extracted_at": None},
            {"source_name": "retired", "last_extracted_at": CHECKPOINT},
        ],
        "load_runs": [factory.run(i) for i in range(40)],
    }


class RecordFactory(Random):
    def pick(self, *values):
        return self.choice(values)

    def dirty(self, clean_value: str, *edge_cases: str) -> str | None:
        """Return ``clean_value``, or occasionally an edge-case, whitespace-padded, blank or null value."""
        draw = self.random()
        if draw < 0.04:
            return self.pick(None, "", " ")
        text = self.choice(edge_cases) if edge_cases and draw < 0.2 else clean_value
        return (
            self.choice(WHITESPACE_CHARS) + text + self.choice(WHITESPACE_CHARS)
            if self.random() < 0.1
            else text
        )

    def number(self, *typical_values: str) -> str | None:
        return self.dirty(
            self.choice(typical_values), *EDGE_CASE_NUMBERS, *INVALID_NUMBERS
        )

    def time(self) -> datetime:
        hours = self.pick(-547.5, -24, 0, 1, 2, 24, 25, 26, 48, 722, 746, 1500)
        return CHECKPOINT + timedelta(hours=hours, microseconds=self.pick(0, 0, 0, 1))

    def time_text(self) -> str | None:
        return self.dirty(
            self.time().isoformat(self.pick("T", " ")) + self.pick("", "Z"),
            "2025-04-02",
            *INVALID_TIMESTAMPS,
        )

    def day(self) -> date:
        if self.random() < 0.6:
            return date(2024, 12, 30) + timedelta(weeks=self.randrange(14))
        edge_dates = (
            "2024-01-31",
            "2024-02-29",
            "2024-03-01",
            "2024-12-31",
            "2025-02-28",
            "2025-03-01",
            "2025-04-14",
        )
        return date.fromisoformat(self.choice(edge_dates))

    def amount(self) -> Decimal:
        return Decimal(self.choice(AMOUNTS))

    def skewed(self, values: list[str]) -> str:
        return self.choice(values[: self.pick(1, 4, len(values), len(values))])

    def feed(self, make_record, num_records: int) -> Records:
        records = [
            {"seq": 3 * i, **make_record(), "received_at": self.time()}
            for i in range(num_records)
        ]
        with_duplicates = (
            records + self.choices(records, k=num_records // 8) + [records[7]] * 30
        )
        self.shuffle(with_duplicates)
        return with_duplicates

    def sale(self) -> dict:
        edge_dates = (
            "2025-12-02T23:59:59Z",
            "2025-12-01",
            "1582-10-10",
            "0001-01-01",
            "9999-12-31",
            *INVALID_TIMESTAMPS,
        )
        return {
            "sale_id": self.dirty(f"T{self.randrange(700, 1100)}", "T0", "t701"),
            "sale_date": self.dirty(
                self.pick(self.day().isoformat(), "2025-12-20"), *edge_dates
            ),
            "store_id": self.dirty(self.skewed(STORES), "NEW"),
            "product_id": self.dirty(self.skewed(PRODUCTS), "UNLISTED"),
            "customer_id": self.dirty(self.choice(CUSTOMERS)),
            "quantity": self.number("1", "2", "3.0", "7"),
            "unit_price": self.number("1.05", "2.5", "10", "0.125"),
            "discount": self.number("0", "0.1", "0.125", "1", "1.5"),
            "total_amount": self.number("0", "1.005", "2.675", "10"),
            "payment_method": self.dirty(
                self.pick("card", "CASH", "Qr", "online"), 'gift, "red"', "two\r\nlines"
            ),
            "updated_at": self.time_text(),
        }

    def product(self) -> dict:
        return {
            "product_id": self.dirty(self.skewed(PRODUCTS)),
            "product_name": self.dirty(self.choice(NAMES)),
            "category": self.dirty(self.pick("toys", "HOME-office", "general")),
            "brand": self.dirty("acme"),
            "cost_price": self.number("0", "1.50", "1.504", "12"),
            "retail_price": self.number("3", "3.001", "8"),
            "is_active": self.pick(True, False, None),
            "updated_at": self.time_text(),
        }

    def count(self) -> dict:
        return {
            "store_id": self.dirty(self.skewed(STORES), "DEPOT"),
            "product_id": self.dirty(self.skewed(PRODUCTS)),
            "quantity_on_hand": self.number("0", "0.9", "5", "10", "40"),
            "reorder_level": self.number("0", "5", "5.5"),
            "last_restock_date": self.time_text(),
            "updated_at": self.time_text(),
        }

    def crm_row(self, customer_id: str) -> dict:
        return {
            "id": customer_id,
            "first_name": self.choice(NAMES),
            "last_name": self.choice(NAMES),
            "email": self.dirty(
                "Ann@Shop.EXAMPLE", "no-at.example", "no@dot", "dot.first@x"
            ),
            "phone": self.dirty("+000 1", "nan", "None", "NaN"),
            "city": self.dirty(self.choice(NAMES)),
            "loyalty_tier": self.dirty("gold"),
            "created_at": self.pick(self.time(), None),
            "updated_at": self.pick(self.time(), self.time(), CHECKPOINT, None),
        }

    def landed_files(self) -> Records:
        body_factories = {
            "sales_csv": self.csv_file,
            "products_json": self.catalogue,
            "inventory_api": self.api_page,
        }
        files = [
            (source, make_body())
            for source, make_body in body_factories.items()
            for _ in range(40)
        ]
        return [
            {
                "file_id": i,
                "source_name": source,
                "batch_id": i // 3,
                "received_at": self.time(),
                "body": body,
            }
            for i, (source, body) in enumerate(files)
        ]

    def csv_file(self) -> str | None:
        if self.random() < 0.1:
            return self.pick(None, "", "\n\r\n", "\N{BYTE ORDER MARK}")
        columns = [
            *SALES_FEED.cells,
            *self.pick([], [], ["till", "Quantity"], ["sale_id", "a,b"]),
        ]
        header = self.sample(columns, len(columns) - self.pick(0, 0, 1, 2))
        buffer = io.StringIO()
        line_end = self.pick("\n", "\r\n")
        writer = csv.writer(
            buffer,
            lineterminator=line_end,
            quoting=self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL),
        )
        buffer.write(
            self.pick("", "", "\N{BYTE ORDER MARK}") + self.pick("", "", line_end)
        )
        writer.writerow(header)
        for sale in (self.sale() for _ in range(self.randrange(12))):
            fields = [*(sale.pop(column, "other") for column in header), "surplus"]
            writer.writerow(fields[: self.pick(-1, -1, -1, -1, -1, -3, None)])
            buffer.write(self.pick("", "", "", line_end))
        return buffer.getvalue().removesuffix(self.pick("", line_end))

    def json_records(self, make_record, **field_variants: tuple) -> list:
        records = []
        for _ in range(self.randrange(6)):
            record = make_record() | {"unknown": {"nested": [1]}}
            record |= {
                name: self.choice(variants)
                for name, variants in field_variants.items()
                if self.random() < 0.5
            }
            partial = {
                name: value for name, value in record.items() if self.random() < 0.95
            }
            records.append(
                partial
                if self.random() < 0.9
                else self.pick(None, 3, '{"product_id": "P1"}', [partial])
            )
        return records

    def document(self, payload: object) -> str | None:
        text = json.dumps(
            payload, indent=self.pick(None, 2), ensure_ascii=self.pick(True, False)
        )
        return (
            text
            if self.random() < 0.75
            else self.pick(text[:-1], text + " x", *MALFORMED_DOCUMENTS)
        )

    def catalogue(self) -> str | None:
        prices = (3, 1.005, 1e-7, 4e12, True, [1])
        flags = (0, 0.0, 1, -2.5, "", "false", "0")
        records = self.json_records(
            self.product, cost_price=prices, retail_price=prices, is_active=flags
        )
        return self.document(self.pick(records, {"products": records}))

    def api_page(self) -> str | None:
        records = self.json_records(
            self.count, quantity_on_hand=(0, 4, 2.5, -1), reorder_level=(5, None)
        )
        page = {
            "total": self.pick(3, 3, 8, 8, "8"),
            "offset": self.pick(0, 0, 2, 5, 2.0, None),
            "items": records,
        }
        return self.document(self.pick(records, page, page, page))

    def stored_sale(self, index: int) -> dict:
        return {
            "sale_id": f"T{index}",
            "sale_key": 2 * index,
            "sale_date": self.day(),
            "store_id": self.skewed(STORES),
            "product_id": self.skewed(PRODUCTS),
            "customer_id": self.pick(
                None, "C0", self.skewed(CUSTOMERS), self.choice(CUSTOMERS)
            ),
            "quantity": self.pick(1, 1, 1, 2, 5, 0, -1),
            "unit_price": self.pick(Decimal("1.43"), self.amount()),
            "discount": self.pick(
                None, *map(Decimal, ("0", "0.10", "0.11", "0.20", "0.5", "1", "-0.1"))
            ),
            "total_amount": self.amount(),
            "cost_amount": self.pick(Decimal(1), self.amount()),
            "profit_amount": self.amount(),
            "payment_method": self.pick(
                "CARD", "CASH", "QR", "ONLINE", "OTHER", "card"
            ),
            "updated_at": self.time(),
        }

    def snapshot(self, index: int) -> dict:
        return {
            "snapshot_key": 5 * index,
            "store_id": self.skewed(STORES),
            "product_id": self.skewed(PRODUCTS),
            "quantity_on_hand": self.pick(0, 0, -2, 3, 5, 6, 9, 20, 60, 250_000),
            "reorder_level": self.pick(0, 5, 5, 30, -3),
            "last_restock_date": self.pick(self.day(), self.day(), None),
            "snapshot_date": self.day(),
            "updated_at": self.time(),
        }

    def stored_product(self, product_key: int, product_id: str) -> dict:
        return {
            "product_id": product_id,
            "product_key": product_key,
            "product_name": self.choice(NAMES),
            "category": self.pick(
                "Toys", "Toys", "toys", "General", "Uncategorized", "ALL"
            ),
            "brand": self.pick("Acme", None),
            "cost_price": self.amount(),
            "retail_price": self.amount(),
            "is_active": self.pick(True, True, False, None),
            "updated_at": self.time(),
        }

    def stored_customer(self, index: int) -> dict:
        return {
            "customer_id": f"C{index}",
            "customer_key": index + 100,
            "full_name": self.choice(NAMES),
            "email": self.pick(
                None, "", f"{index // 2}", f"{index // 2}", f"{index // 2}"
            ),
            "phone": self.pick(
                None, "", "0", f"{(index + 1) // 2}", f"{(index + 1) // 2}"
            ),
            "loyalty_tier": self.pick(None, "Gold", "gold", "Anonymous", "Unknown"),
            "created_at": self.time(),
            "updated_at": self.time(),
        }

    def store(self, store_key: int, store_id: str) -> dict:
        region = self.pick("North", "Unknown", "ALL")
        return {
            "store_id": store_id,
            "store_key": store_key,
            "store_name": "Corner",
            "city": "Town",
            "region": region,
        }

    def run(self, index: int) -> dict:
        counters = {
            name: self.pick(0, 3, 70, "7", 2.5, None)
            for name in ("extracted", "dropped", "duplicates")
        }
        sources = {"sales_csv": counters, "with.dot": {"dropped": 1}}
        return {
            "run_id": f"RUN_{index:012X}",
            "run_type": "FULL",
            "status": self.pick("SUCCESS", "SUCCESS", "SUCCESS", "success", "RUNNING"),
            "started_at": self.time(),
            "source_metrics": self.document(
                {"sources": self.pick(sources, sources, sources, [1])}
            ),
        }
