"""The retail chain's six source entities, their landing tables and the refresh schedule."""

from __future__ import annotations

from dataclasses import dataclass

AUDIT = ("created_timestamp", "updated_timestamp", "is_active")
LANDING = ("ingest_batch", "ingested_at")


@dataclass(frozen=True)
class Entity:
    """A source entity: its model name, bronze table, key and source columns (file order).

    ``back_dated`` entities keep a ``snapshot_updated_at`` effective time for their history
    dimension; ``prefix`` is the column prefix its dimension and the wide table use."""

    name: str
    table: str
    key: str
    columns: tuple[str, ...]
    back_dated: bool
    prefix: str

    @property
    def ids(self) -> tuple[str, ...]:
        """The entity's key and the keys of others that it refers to."""
        return tuple(c for c in self.columns if c.endswith("_id"))

    @property
    def silver_columns(self) -> tuple[str, ...]:
        extra = ("snapshot_updated_at",) if self.back_dated else ()
        return self.columns + extra + ("processed_at",)


CUSTOMERS = Entity(
    "customers",
    "shop_customers",
    "customer_id",
    ("customer_id", "first_name", "last_name", "email", "phone", "city", "province", "country") + AUDIT,
    True,
    "customer_",
)
STORES = Entity(
    "stores",
    "shop_stores",
    "store_id",
    ("store_id", "store_name", "city", "province", "country") + AUDIT,
    True,
    "store_",
)
PRODUCTS = Entity(
    "products",
    "shop_products",
    "product_id",
    ("product_id", "product_name", "category", "brand", "price") + AUDIT,
    True,
    "product_",
)
EMPLOYEES = Entity(
    "employees",
    "shop_employees",
    "employee_id",
    ("employee_id", "store_id", "first_name", "last_name", "email", "job_title", "salary") + AUDIT,
    True,
    "employee_",
)
ORDERS = Entity(
    "orders",
    "shop_orders",
    "order_id",
    ("order_id", "customer_id", "store_id", "order_timestamp", "payment_method", "order_status", "total_amount")
    + AUDIT,
    False,
    "order_",
)
ORDER_ITEMS = Entity(
    "order_items",
    "shop_order_items",
    "order_item_id",
    ("order_item_id", "order_id", "product_id", "quantity", "unit_price", "line_amount") + AUDIT,
    False,
    "order_item_",
)

ENTITIES = (CUSTOMERS, STORES, PRODUCTS, EMPLOYEES, ORDERS, ORDER_ITEMS)
BY_NAME = {e.name: e for e in ENTITIES}
BY_TABLE = {e.table: e for e in ENTITIES}

#: Source data types, as declared by the source DDL (used to read files with a fixed schema).
SOURCE_TYPES = {
    "customers": "customer_id bigint, first_name string, last_name string, email string, phone string, "
    "city string, province string, country string",
    "stores": "store_id bigint, store_name string, city string, province string, country string",
    "products": "product_id bigint, product_name string, category string, brand string, price decimal(10,2)",
    "employees": "employee_id bigint, store_id bigint, first_name string, last_name string, email string, "
    "job_title string, salary decimal(10,2)",
    "orders": "order_id bigint, customer_id bigint, store_id bigint, order_timestamp timestamp_ntz, "
    "payment_method string, order_status string, total_amount decimal(12,2)",
    "order_items": "order_item_id bigint, order_id bigint, product_id bigint, quantity int, "
    "unit_price decimal(10,2), line_amount decimal(12,2)",
}
AUDIT_TYPES = "created_timestamp timestamp_ntz, updated_timestamp timestamp_ntz, is_active string"


def source_ddl(entity: Entity) -> str:
    """DDL string of an entity's source columns, for ``DataFrameReader.schema``."""
    return f"{SOURCE_TYPES[entity.name]}, {AUDIT_TYPES}"


#: Declared text lengths of the source DDL, by column name (limits in characters).
TEXT_LIMITS = {
    "customers": {"first_name": 100, "last_name": 100, "email": 255, "phone": 50, "city": 100,
                  "province": 100, "country": 100, "is_active": 1},
    "stores": {"store_name": 255, "city": 100, "province": 100, "country": 100, "is_active": 1},
    "products": {"product_name": 255, "category": 100, "brand": 100, "is_active": 1},
    "employees": {"first_name": 100, "last_name": 100, "email": 255, "job_title": 100, "is_active": 1},
    "orders": {"payment_method": 50, "order_status": 50, "is_active": 1},
    "order_items": {"is_active": 1},
}


@dataclass(frozen=True)
class Run:
    """One scheduled refresh: it reads ingest batch ``batch`` and stamps ``run_ts``."""

    number: int
    batch: int
    run_ts: str


#: The three refreshes after the first full load and the two incremental deliveries.
SCHEDULE = (
    Run(1, 1, "2026-01-05 00:00:00"),
    Run(2, 2, "2026-05-04 00:00:00"),
    Run(3, 3, "2026-09-07 00:00:00"),
)

#: Declared foreign keys, tested on silver: (child model, column, parent model).
RELATIONSHIPS = (
    ("employees", "store_id", "stores"),
    ("orders", "customer_id", "customers"),
    ("orders", "store_id", "stores"),
    ("order_items", "order_id", "orders"),
    ("order_items", "product_id", "products"),
)
