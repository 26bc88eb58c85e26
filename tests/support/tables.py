"""Builders for small test input tables. All IDs, names and text are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from parcelclock.sources import SCHEMAS, parse_schema

Rows = Sequence[dict]

PARTITION_DATE = date(2024, 6, 1)
WEEK_START = date(2024, 5, 27)
GUARANTEE_CREDIT_TEXT = "Cashback for Priority Delivery Guarantee against order"

parse_time = datetime.fromisoformat


def june_time(time_of_day: str, day: int = 1) -> datetime:
    """Return a datetime for the given time and day in June 2024."""
    return parse_time(f"2024-06-{day:02} {time_of_day}")


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples with the given schema."""
    names = parse_schema(schema).names
    return spark.createDataFrame(
        make_arrow_table(schema, [dict(zip(names, r)) for r in rows]), schema
    )


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table. `dt` defaults to PARTITION_DATE; other missing columns are null."""
    dated_rows = [{"dt": PARTITION_DATE} | row for row in rows]
    return pa.Table.from_pylist(dated_rows, to_arrow_schema(parse_schema(schema)))


def add_files(
    folder: Path, tables: Mapping[str, Rows], schemas: Mapping[str, str] = SCHEMAS
) -> Path:
    """Append one Parquet file to each of the given tables."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(make_arrow_table(schemas[name], rows), file)
    return folder


def write_tables(
    folder: Path, schemas: Mapping[str, str] = SCHEMAS, **tables: Rows
) -> Path:
    """Write every table in `schemas` to the folder. Tables not provided are written empty."""
    return add_files(folder, {name: [] for name in schemas} | tables, schemas)


def make_order(order_id: str = "1", **columns) -> dict:
    """Build a recent consumer priority order with a reference ID, eligible for the report."""
    defaults = {"mercury_client": "PE", "flash_priority_delivery_flag": 1}
    return defaults | {"order_id": order_id, "reference_id": f"R{order_id}"} | columns


def make_order_due_at_noon(order_id: str, **columns) -> dict:
    """Build an order placed at 09:00 and due at 12:00."""
    times = {
        "order_placed_at": june_time("09:00"),
        "committed_expected_delivery_date": june_time("12:00"),
    }
    return make_order(order_id, **times | columns)


def make_shipment(number: int = 1, **columns) -> dict:
    """Build a shipment linked to the order with the same ID."""
    return {"shipment_id": number, "reference_id": f"R{number}"} | columns


def task(number: int = 1, **columns) -> dict:
    """Build a recent trip task linked to the shipment with the same ID."""
    return {
        "task_id": number,
        "shipment_id": number,
        "created_on": "2024-06-01 04:00:00",
    } | columns


def make_task_log(
    task_id: int | None, status: str | None, created_on: str | None, **columns
) -> dict:
    """Build a rider status log row with `created_on` in UTC."""
    return {"task_id": task_id, "status": status, "created_on": created_on} | columns


def make_wallet_credit(number: int, suffix: str, **columns) -> dict:
    """Build a delivery guarantee wallet credit whose `reason_info` ends with `suffix`."""
    return {
        "id": number,
        "reason": 3,
        "is_credit": 1,
        "reason_info": GUARANTEE_CREDIT_TEXT + suffix,
    } | columns


# Dates and times at or near the boundaries of the lookback window, a batch, night hours, a burst,
# the local date, the epoch, or a daylight saving transition in the test session's time zone.
_PARTITION_DAYS = (
    "03-31 04-01 04-30 05-01 05-01 05-02 05-03 05-31 06-01 06-10 06-11 06-30 07-02"
)
_EVENT_DAYS = "03-10 04-18 04-30 04-30 05-01 05-01 05-01 05-01 05-02 05-02 05-31 06-20 06-30 07-01"
_TIMES_OF_DAY = """
    00:00 00:30 02:30 04:30 05:30 08:00 10:00 10:00 10:00:00.5 10:01:01 10:30 11:00:00.000001 14:00
    15:30 18:29:59 18:30 22:00 23:59:59 23:59:59.999999
"""
# Deliberately malformed timestamp strings.
_MALFORMED_TIMESTAMPS = [
    "",
    "NULL",
    "0000-00-00 00:00:00",
    "31/05/2024 10:15",
    "2024-13-01 10:00:00",
    "2024-06-31 10:00:00",
    "2024-06-01 24:00:00",
    "2024-06-01 10:00:60",
    "2024-06-01",
    "2024-06-01T10:00:00",
    "2024-06-01 10:00:00Z",
    "2024-06-01 10:00:00.",
    "2024-06-01 10:00:00.1234567",
    "2024-06-01 10:00:00\n",
    " 2024-06-01 10:00:00",
]
_AMOUNT_TEXTS = (
    "25|25.0|25.999|-25.9|+7|007|25.|.5|1e2| 25|NA||Rs 50|٢٥|99999999.999|3000000000"
)
_STATUSES = """CREATED|ASSIGNED|STARTED|STARTED|ARRIVED|UNFINISHED|POSTPONED|CANCELLED|COMPLETED|\
COMPLETED|completed|COMPLETED """


class _RandomSampler(random.Random):
    """Sample from small value pools to produce duplicate keys, timestamp ties and 10% nulls."""

    def pick(self, *values):
        return None if self.random() < 0.1 else self.choice(values)

    def flag(self):
        return self.pick(0, 1, 1, 2)

    def number(self, count: int):
        return self.pick(*range(1, count + 1))

    def label(self, prefix: str, count: int):
        return self.pick(
            "", f"{prefix.lower()}1", *(f"{prefix}{n}" for n in range(count))
        )

    def order_id(self) -> str:
        template = self.choice(["{}", "{}", "{}", "CO{}-1", "CO{}-1", "0{}"])
        return template.format(self.randint(1, 40))

    def money(self):
        return self.pick(
            *map(Decimal, ("0", "25", "25.90", "49.99", "-10.50", "99999999.99"))
        )

    def day(self, days: str = _PARTITION_DAYS) -> date:
        return date.fromisoformat(f"2024-{self.choice(days.split())}")

    def moment(self):
        day = date(1969, 12, 31) if self.random() < 0.01 else self.day(_EVENT_DAYS)
        time_of_day = time.fromisoformat(self.choice(_TIMES_OF_DAY.split()))
        return self.pick(datetime.combine(day, time_of_day))

    def moments(self, names: str) -> dict:
        return {name: self.moment() for name in names.split()}

    def flags(self, names: str) -> dict:
        return {name: self.flag() for name in names.split()}

    def time_text(self):
        if self.random() < 0.1:
            return self.choice(_MALFORMED_TIMESTAMPS)
        timestamp = self.moment()
        return timestamp and (
            str(timestamp).rstrip("0") if timestamp.microsecond else str(timestamp)
        )

    def some(self, make_element):
        return self.pick(
            [self.pick(make_element()) for _ in range(self.choice([0, 1, 1, 1, 2, 3]))]
        )

    def rows(self, count: int, make_row, repeats: bool = True) -> list[dict]:
        records = [
            make_row(number) | {"dt": self.day()} for number in range(1, count + 1)
        ]
        records += self.choices(records, k=count // 10) if repeats else []
        self.shuffle(records)
        return records


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all twelve tables with nulls, duplicates, ties and orphan keys wherever allowed."""
    rng = _RandomSampler(seed)
    return (
        _generate_order_tables(rng)
        | _generate_delivery_tables(rng)
        | _generate_stock_tables(rng)
        | _generate_payment_tables(rng)
    )


def _generate_order_tables(rng: _RandomSampler) -> dict[str, list[dict]]:
    def make_order_row(_) -> dict:
        return {
            "order_id": rng.order_id(),
            "parent_order_id": rng.number(300),
            "external_order_id": rng.number(300),
            "reference_id": rng.label("R", 150),
            "partner_id": rng.number(12),
            "mercury_client": rng.pick("PE", "PE", "MP", "MP-OTC", "MP-MARG", "pe"),
            "order_source": rng.pick("PRODUCT_OMS", "APP"),
            "order_category": rng.pick(
                "RX", "RX", "OTC", "OTC", "b2b_cd", "B2B_CD", "B2B2B_CD"
            ),
            "order_status": rng.pick("DELIVERED", "CANCELLED"),
            "delivery_type": rng.pick("EXPRESS", "SAME_DAY"),
            "thea_city_name": rng.pick("Alpha", "", None),
            "supplier_city_name": rng.pick("Alpha", "Beta"),
            "delivery_city_name": rng.pick("Alpha", "Alpha", "Alpha ", "Béta"),
            "delivery_pincode": rng.pick(
                "01", "1", "02", "10", "11", "Ａ", "😀", "a=b"
            ),
            "flash_asset_name": rng.label("Hub", 2),
            "speinter_name": rng.label("Rider", 4),
            "order_placed_date": rng.pick(rng.day()),
            "flash_priority_delivery_flag": rng.pick(1, 1, 1, 1, 1, 0, 2),
            **rng.moments(
                "order_placed_at committed_expected_delivery_date original_order_edd"
            ),
            "max_rfd_time": rng.moment(),
            "min_cancelled_time": rng.pick(None, None, None, rng.moment()),
            **rng.flags(
                "is_jit sidelined_flag marketplace_flag refrigeration_flag rerouted_flag"
            ),
            "is_partially_delivered": rng.flag(),
        }

    def make_warehouse_row(_) -> dict:
        return {
            "external_order_id": rng.randint(1, 300),
            "order_category": rng.pick("RX", "OTC", "OTC", "B2B_CD"),
            **rng.moments(
                "min_task_created_time min_task_assigned_time min_ready_for_billing_time"
            ),
            **rng.moments(
                "min_store_invoice_generated_time min_customer_invoice_generated_time"
            ),
            "max_rfd_time": rng.moment(),
            "delivery_charge": rng.money(),
            "total_amount": rng.money(),
        }

    def make_partner_row(_) -> dict:
        retailer_types = ("franchise_fofo", "franchise_coco", "inclinincpharmacy")
        flags = {
            f"is_retailer_{retailer_type}": rng.pick(0, 0, 0, 1)
            for retailer_type in retailer_types
        }
        return {"partner_id": rng.randint(1, 12), **flags}

    return {
        "order_facts": rng.rows(240, make_order_row),
        "warehouse_orders": rng.rows(300, make_warehouse_row),
        "partners": rng.rows(12, make_partner_row),
    }


def _generate_delivery_tables(rng: _RandomSampler) -> dict[str, list[dict]]:
    def make_shipment_row(_) -> dict:
        return {
            "shipment_id": rng.randint(1, 90),
            "reference_id": rng.label("R", 150),
            "lbn": rng.label("L", 40),
            "partner": rng.pick("FAST", "fast", "SLOW"),
            "partner_name": rng.pick("Fast Couriers", "Slow Couriers"),
            "shipment_status": rng.pick("DELIVERED", "VERIFY", "verify", "Ａ", "😀"),
            **rng.flags("rerouted_flag is_cust_logistics_delay"),
            **rng.moments(
                "committed_expected_delivery_date first_mile_out_time_forward"
            ),
            **rng.moments("mid_mile_out_time_forward first_ofd_time latest_ofd_time"),
            **rng.moments("delivered_time shipment_cancellation_time"),
        }

    def make_task_row(_) -> dict:
        return {
            "task_id": rng.choice([1, *range(1, 80)]),
            "shipment_id": rng.number(100),
            "trip_id": rng.number(50),
            "latest_task_flag": rng.flag(),
            "created_on": rng.time_text(),
        }

    def make_log_row(number: int) -> dict:
        return {
            "task_id": 1 if number % 3 == 0 else rng.number(90),
            "shipment_id": rng.number(100),
            "status": rng.pick(*_STATUSES.split("|")),
            "created_on": rng.time_text(),
            "remarks": rng.pick(
                "", 'said "later",\nrang twice\r\n', "🚚 दरवाज़ा बंद", "x" * 10_000
            ),
        }

    def make_scan_row(_) -> dict:
        scan = {"lbn": rng.label("L", 50), "fm_aggregator_id": rng.number(3)}
        return scan | {"created_on": rng.time_text()}

    return {
        "shipments": rng.rows(220, make_shipment_row),
        "trip_tasks": rng.rows(180, make_task_row),
        "task_logs": rng.rows(900, make_log_row),
        "first_mile_logs": rng.rows(200, make_scan_row),
    }


def _generate_stock_tables(rng: _RandomSampler) -> dict[str, list[dict]]:
    def make_note_row(number: int) -> dict:
        line_item = {
            "id": number,
            "order_id": rng.number(45),
            "ucode": rng.label("U", 5),
        }
        return line_item | {"create_time": rng.time_text()}

    def make_stock_check_row(number: int) -> dict:
        note_id = 1 if number % 3 == 0 else rng.number(130)
        availability = rng.pick(0, 0, 1, 1, 2)
        return {
            "medicine_notes_id": note_id,
            "availability": availability,
            "logged_at": rng.moment(),
        }

    return {
        "medicine_notes": rng.rows(120, make_note_row, repeats=False),
        "quantity_logs": rng.rows(450, make_stock_check_row),
    }


def _generate_payment_tables(rng: _RandomSampler) -> dict[str, list[dict]]:
    def make_customer_order_row(number: int) -> dict:
        amounts = _AMOUNT_TEXTS.split("|")
        return {
            "order_id": rng.randint(1, 40 if number % 5 == 0 else 300),
            "tenant": rng.pick("north", "south"),
            "user_type_monthly": rng.pick(
                "New User", "Placed_but_not_fulfilled", "new user", "Old"
            ),
            **rng.flags("loyalty_order chronic_flag is_priority_delivery"),
            "is_cc_skip": rng.pick(True, False),
            "is_doctor_program": rng.pick(True, False),
            "cc_tat": rng.pick(0.0, 2.5),
            "charges": rng.some(lambda: (rng.money(), rng.moment())),
            "cashbacks": rng.some(
                lambda: (rng.flag(), rng.pick(*amounts), rng.pick(rng.day()))
            ),
        }

    def make_child_order_row(number: int) -> dict:
        charge_type = "EXPRESS_CHARGE"
        offer_type = "PRIORITY_DELIVERY_BREACH"
        commitments = {
            "charges": rng.some(
                lambda: (
                    rng.pick(charge_type, charge_type, charge_type.lower()),
                    rng.money(),
                )
            ),
            "gratifications": rng.some(
                lambda: (rng.pick(offer_type, offer_type, "GOODWILL"), rng.money())
            ),
        }
        stock_states = ("IN_STOCK", "IN_STOCK", "in_stock", "JIT")
        return {
            "id": number,
            "external_id": rng.pick(rng.order_id()),
            "oms_flag": rng.pick("New_OMS", "New_OMS", "Old_OMS"),
            **rng.flags("is_draft_order is_teleconsult_order"),
            "cc_tat_overall": rng.pick(1.0, 7.25),
            "commitments": rng.pick(commitments),
            "order_items": rng.some(
                lambda: (
                    rng.pick(2, 9, 10),
                    rng.pick(*stock_states),
                    rng.pick(rng.day()),
                )
            ),
        }

    def make_wallet_row(number: int) -> dict:
        suffix = rng.choice(
            [" {}", " {}", " {}", " {}", " {} ", " {}.", "\t{}", ": {}"]
        )
        prefix = rng.choice(
            [
                GUARANTEE_CREDIT_TEXT,
                GUARANTEE_CREDIT_TEXT,
                "long " * 900 + GUARANTEE_CREDIT_TEXT,
                GUARANTEE_CREDIT_TEXT.lower(),
            ]
        )
        return {
            "id": number,
            "vendor_order_id": rng.number(40),
            "reason": rng.pick(3, 3, 3, 3, 1),
            "is_credit": rng.pick(1, 1, 1, 1, 0),
            "amount": rng.money(),
            "reason_info": rng.pick(prefix + suffix.format(rng.order_id())),
        }

    return {
        "customer_orders": rng.rows(160, make_customer_order_row),
        "child_orders": rng.rows(90, make_child_order_row, repeats=False),
        "wallet_transactions": rng.rows(300, make_wallet_row, repeats=False),
    }
