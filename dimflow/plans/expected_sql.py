"""DuckDB statements of what the warehouse jobs return, over the bronze tables registered as
views under their own names (``shop_customers`` ... ``customer_cdc``).

They are written in a different form from the Spark plans on purpose, so that agreement
means something: the three incremental silver runs become one set-based query (each run's
watermark is the newest change time of the deliveries before it), the history dimensions
are derived from the versions each run wrote instead of by iterated merges, and the
point-in-time lookups are plain range joins without salting.  The test suite runs both and
compares the results.
"""

from __future__ import annotations

from dimflow.plans.schema import ENTITIES, SCHEDULE, Entity

OPEN_END = "TIMESTAMP '9999-12-31 00:00:00'"
FLOOR = "TIMESTAMP '1900-01-01 00:00:00'"


def _run_ts_case(col: str = "run") -> str:
    whens = " ".join(f"WHEN {r.number} THEN TIMESTAMP '{r.run_ts}'" for r in SCHEDULE)
    return f"CASE {col} {whens} END"


def _silver_ctes(e: Entity) -> str:
    """Watermarks, admitted rows, rows written per run, and the final silver state."""
    marks = [f"SELECT {SCHEDULE[0].number} AS run, {SCHEDULE[0].batch} AS batch, CAST(NULL AS TIMESTAMP) AS wm"]
    for i, r in enumerate(SCHEDULE[1:], start=1):
        earlier = ", ".join(str(x.batch) for x in SCHEDULE[:i])
        marks.append(
            f"SELECT {r.number}, {r.batch}, COALESCE((SELECT max(updated_timestamp) FROM {e.table} "
            f"WHERE ingest_batch IN ({earlier})), {FLOOR})"
        )
    rest = [c for c in e.columns if c not in (e.key, "updated_timestamp")]
    tiebreak = ", ".join(f"{c} DESC NULLS LAST" for c in rest)
    cols = ", ".join(e.columns)
    snap = (
        "CASE WHEN run = 1 THEN created_timestamp ELSE updated_timestamp END AS snapshot_updated_at, "
        if e.back_dated
        else ""
    )
    n = e.name
    return f"""
{n}_marks AS ({' UNION ALL '.join(marks)}),
{n}_written AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT b.*, m.run, row_number() OVER (
      PARTITION BY b.{e.key}, m.run
      ORDER BY b.updated_timestamp DESC NULLS LAST, b.ingested_at DESC NULLS LAST, {tiebreak}) AS _rn
    FROM {e.table} b JOIN {n}_marks m ON b.ingest_batch = m.batch
    WHERE m.wm IS NULL OR b.updated_timestamp > m.wm)
  WHERE _rn = 1),
{n}_staged AS (
  SELECT {cols}, {snap}{_run_ts_case()} AS processed_at, run FROM {n}_written),
{n}_silver AS (
  SELECT * EXCLUDE (run, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {e.key} ORDER BY run DESC) AS _rn FROM {n}_staged)
  WHERE _rn = 1)"""


def _sk(key: str) -> str:
    return f"md5(concat_ws('||', CAST({key} AS VARCHAR), CAST(updated_timestamp AS VARCHAR)))"


_WIDE = f"""
wide AS (
  SELECT o.order_id, o.customer_id, o.store_id, o.order_timestamp, o.payment_method, o.order_status,
    o.total_amount, o.created_timestamp AS order_created_timestamp,
    o.updated_timestamp AS order_updated_timestamp, o.is_active AS order_is_active,
    o.processed_at AS order_processed_at, TIMESTAMP '{SCHEDULE[-1].run_ts}' AS obt_b_processed_at,
    c.first_name AS customer_first_name, c.last_name AS customer_last_name, c.email AS customer_email,
    c.phone AS customer_phone, c.city AS customer_city, c.province AS customer_province,
    c.country AS customer_country, c.created_timestamp AS customer_created_timestamp,
    c.updated_timestamp AS customer_updated_timestamp, c.is_active AS customer_is_active,
    c.processed_at AS customer_processed_at,
    i.order_item_id, i.product_id, i.quantity, i.unit_price, i.line_amount,
    i.created_timestamp AS order_item_created_timestamp, i.updated_timestamp AS order_item_updated_timestamp,
    i.is_active AS order_item_is_active, i.processed_at AS order_item_processed_at,
    p.product_name, p.category, p.brand, p.price, p.created_timestamp AS product_created_timestamp,
    p.updated_timestamp AS product_updated_timestamp, p.is_active AS product_is_active,
    p.processed_at AS product_processed_at,
    s.store_name, s.city AS store_city, s.province AS store_province, s.country AS store_country,
    s.created_timestamp AS store_created_timestamp, s.updated_timestamp AS store_updated_timestamp,
    s.is_active AS store_is_active, s.processed_at AS store_processed_at
  FROM orders_silver o
  LEFT JOIN customers_silver c ON o.customer_id = c.customer_id
  LEFT JOIN order_items_silver i ON o.order_id = i.order_id
  LEFT JOIN products_silver p ON i.product_id = p.product_id
  LEFT JOIN stores_silver s ON o.store_id = s.store_id)"""


def _dim_ctes(name: str, key: str, u: str, select: str) -> str:
    """History from the versions the runs wrote: a version is kept when it is a key's first,
    or when its start is later than every earlier one (and the first start is known)."""
    return f"""
dim_{name}_cand AS (
  SELECT *, {u} AS _u FROM {name}_staged),
dim_{name}_marked AS (
  SELECT *,
    row_number() OVER (PARTITION BY {key} ORDER BY run) AS _pos,
    max(_u) OVER (PARTITION BY {key} ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _prev,
    first_value(_u) OVER (PARTITION BY {key} ORDER BY run) AS _first
  FROM dim_{name}_cand),
dim_{name}_kept AS (
  SELECT * FROM dim_{name}_marked
  WHERE _pos = 1 OR (_first IS NOT NULL AND _u IS NOT NULL AND _u > _prev)),
dim_{name} AS (
  SELECT {select}, {_run_ts_case()} AS _gold, _u AS valid_from,
    COALESCE(lead(_u) OVER (PARTITION BY {key} ORDER BY run), {OPEN_END}) AS valid_to
  FROM dim_{name}_kept)"""


_AUDIT = "created_timestamp, updated_timestamp, snapshot_updated_at, is_active, processed_at"


def _prefix(prefix: str, cols: str) -> str:
    return ", ".join(f"{c.strip()} AS {prefix}{c.strip()}" for c in cols.split(","))


_DIMS = ",".join(
    [
        _dim_ctes(
            "customers",
            "customer_id",
            "snapshot_updated_at",
            f"customer_id, {_sk('customer_id')} AS customer_sk, "
            + _prefix("customer_", "first_name, last_name, email, phone, city, province, country, " + _AUDIT),
        ),
        _dim_ctes(
            "employees",
            "employee_id",
            "snapshot_updated_at",
            f"employee_id, {_sk('employee_id')} AS employee_sk, "
            + _prefix("employee_", "first_name, last_name, email")
            + ", job_title, salary, store_id, "
            + _prefix("employee_", _AUDIT),
        ),
        _dim_ctes(
            "products",
            "product_id",
            "snapshot_updated_at",
            f"product_id, {_sk('product_id')} AS product_sk, product_name, category, brand, price, "
            + _prefix("product_", _AUDIT),
        ),
        _dim_ctes(
            "stores",
            "store_id",
            "snapshot_updated_at",
            f"store_id, {_sk('store_id')} AS store_sk, store_name, "
            + _prefix("store_", "city, province, country, " + _AUDIT),
        ),
        _dim_ctes(
            "orders",
            "order_id",
            "updated_timestamp",
            "order_id, customer_id, store_id, payment_method, order_status, order_timestamp, total_amount, "
            + _prefix("order_", "created_timestamp, updated_timestamp, is_active, processed_at")
            + f", {_run_ts_case()} AS obt_b_processed_at",
        ),
    ]
)

_FACT = """
fact AS (
  SELECT w.order_item_id, w.order_id,
    COALESCE(c.customer_sk, 'UNKNOWN') AS customer_sk,
    COALESCE(p.product_sk, 'UNKNOWN') AS product_sk,
    COALESCE(s.store_sk, 'UNKNOWN') AS store_sk,
    w.product_id, w.customer_id, w.store_id, w.quantity, w.unit_price, w.line_amount
  FROM wide w
  LEFT JOIN dim_customers c ON w.customer_id = c.customer_id
    AND c.valid_from <= w.order_timestamp AND w.order_timestamp < c.valid_to
  LEFT JOIN dim_products p ON w.product_id = p.product_id
    AND p.valid_from <= w.order_timestamp AND w.order_timestamp < p.valid_to
  LEFT JOIN dim_stores s ON w.store_id = s.store_id
    AND s.valid_from <= w.order_timestamp AND w.order_timestamp < s.valid_to)"""

#: Every warehouse table as a common table expression; DuckDB only evaluates those a query uses.
WAREHOUSE = "WITH " + ",".join(_silver_ctes(e) for e in ENTITIES) + "," + _WIDE + "," + _DIMS + "," + _FACT + "\n"


def _dim_select(name: str, gold: str) -> str:
    return f"SELECT * EXCLUDE (_gold), _gold AS {gold} FROM dim_{name}"


def _reorder(name: str, columns: str) -> str:
    return f"SELECT {columns} FROM dim_{name}"


_SILVER = {f"silver_{e.name}": WAREHOUSE + f"SELECT * FROM {e.name}_silver" for e in ENTITIES}

SALES = "order_item_id, order_id, customer_id, product_id, store_id, quantity, line_amount"

EXPECTED_SQL: dict[str, str] = {
    **_SILVER,
    "order_wide_table": WAREHOUSE + "SELECT * FROM wide",
    "sales_projection": WAREHOUSE + f"SELECT {SALES} FROM wide",
    "sales_since": WAREHOUSE + f"SELECT {SALES} FROM wide WHERE order_timestamp >= TIMESTAMP '2026-06-01 00:00:00'",
    "sales_between": WAREHOUSE
    + "SELECT order_id, customer_id, product_id, store_id, quantity, line_amount FROM wide "
    "WHERE order_timestamp >= TIMESTAMP '2026-06-01 00:00:00' AND order_timestamp < TIMESTAMP '2026-07-01 00:00:00'",
    "wide_customer_join": WAREHOUSE
    + "SELECT w.order_item_id, w.order_id, w.customer_id, w.line_amount, c.city "
    "FROM wide w JOIN customers_silver c ON w.customer_id = c.customer_id",
    "customer_sales": WAREHOUSE
    + "SELECT customer_id, count(*) AS order_item_count, CAST(sum(line_amount) AS DECIMAL(22,2)) AS total_sales "
    "FROM wide GROUP BY customer_id",
    "grain_profile": WAREHOUSE
    + "SELECT count(*) AS total_rows, count(DISTINCT order_item_id) AS distinct_items, "
    "count(DISTINCT order_id) AS distinct_orders FROM wide",
    "order_total_reconciliation": WAREHOUSE
    + "SELECT * FROM (SELECT order_id, CAST(round(max(total_amount), 2) AS DECIMAL(12,2)) AS total_amount, "
    "CAST(round(sum(line_amount), 2) AS DECIMAL(22,2)) AS line_sum FROM wide GROUP BY order_id) "
    "WHERE total_amount <> line_sum",
    "daily_revenue": WAREHOUSE
    + "SELECT CAST(order_timestamp AS DATE) AS day, count(DISTINCT order_id) AS orders, count(order_item_id) AS lines, "
    "CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_amount) AS DECIMAL(22,2)) AS revenue FROM wide GROUP BY 1",
    "store_monthly_sales": WAREHOUSE
    + "SELECT store_id, CAST(date_trunc('month', order_timestamp) AS DATE) AS month, count(DISTINCT order_id) AS orders, "
    "count(order_item_id) AS lines, CAST(sum(line_amount) AS DECIMAL(22,2)) AS revenue FROM wide GROUP BY 1, 2",
    "customer_lifetime_value": WAREHOUSE
    + "SELECT customer_id, min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at, "
    "count(DISTINCT order_id) AS orders, count(order_item_id) AS lines, "
    "CAST(sum(line_amount) AS DECIMAL(22,2)) AS revenue FROM wide WHERE customer_id IS NOT NULL GROUP BY 1",
    "top_products_per_category": WAREHOUSE
    + "SELECT category, rank, product_id, revenue FROM (SELECT *, CAST(row_number() OVER ("
    "PARTITION BY category ORDER BY revenue DESC, product_id) AS INTEGER) AS rank FROM ("
    "SELECT COALESCE(lower(trim(category)), 'unknown') AS category, product_id, "
    "CAST(COALESCE(sum(line_amount), 0) AS DECIMAL(22,2)) AS revenue FROM wide "
    "WHERE order_item_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 10",
    "dim_customers": WAREHOUSE
    + _reorder(
        "customers",
        "customer_id, customer_sk, customer_first_name, customer_last_name, customer_email, customer_phone, "
        "customer_city, customer_province, customer_country, customer_created_timestamp, "
        "customer_updated_timestamp, customer_snapshot_updated_at, customer_is_active, customer_processed_at, "
        "_gold AS customer_gold_processed_at, valid_from, valid_to",
    ),
    "dim_employees": WAREHOUSE
    + _reorder(
        "employees",
        "employee_id, employee_sk, employee_first_name, employee_last_name, employee_email, job_title, salary, "
        "store_id, employee_created_timestamp, employee_updated_timestamp, employee_snapshot_updated_at, "
        "employee_is_active, employee_processed_at, _gold AS employee_gold_processed_at, valid_from, valid_to",
    ),
    "dim_products": WAREHOUSE
    + _reorder(
        "products",
        "product_id, product_sk, product_name, category, brand, price, product_created_timestamp, "
        "product_updated_timestamp, product_snapshot_updated_at, product_is_active, product_processed_at, "
        "_gold AS product_gold_processed_at, valid_from, valid_to",
    ),
    "dim_stores": WAREHOUSE
    + _reorder(
        "stores",
        "store_id, store_sk, store_name, store_city, store_province, store_country, store_created_timestamp, "
        "store_updated_timestamp, store_snapshot_updated_at, store_is_active, store_processed_at, "
        "_gold AS store_gold_processed_at, valid_from, valid_to",
    ),
    "dim_orders": WAREHOUSE
    + _reorder(
        "orders",
        "order_id, customer_id, store_id, payment_method, order_status, order_timestamp, total_amount, "
        "order_created_timestamp, order_updated_timestamp, order_is_active, order_processed_at, "
        "obt_b_processed_at, _gold AS order_gold_processed_at, valid_from, valid_to",
    ),
    "customer_history_backfill": WAREHOUSE + "SELECT customer_id, customer_sk, valid_from, valid_to FROM dim_customers",
    "current_customers": WAREHOUSE
    + "SELECT customer_id, customer_sk, customer_city, customer_province, customer_country, customer_is_active, "
    f"valid_from FROM dim_customers WHERE valid_to = {OPEN_END}",
    "dim_customers_as_of": WAREHOUSE
    + "SELECT customer_id, customer_sk, customer_city, customer_province, customer_country, valid_from, valid_to "
    "FROM dim_customers WHERE valid_from <= TIMESTAMP '2026-03-01 00:00:00' "
    "AND TIMESTAMP '2026-03-01 00:00:00' < valid_to",
    "fact_orders": WAREHOUSE + "SELECT * FROM fact",
    "sales_by_city_as_of_order": WAREHOUSE
    + "SELECT CASE WHEN c.customer_id IS NULL THEN 'UNKNOWN' ELSE c.customer_city END AS city_at_order, "
    "count(*) AS order_lines, CAST(sum(w.line_amount) AS DECIMAL(22,2)) AS revenue FROM wide w "
    "LEFT JOIN dim_customers c ON w.customer_id = c.customer_id AND c.valid_from <= w.order_timestamp "
    "AND w.order_timestamp < c.valid_to WHERE w.order_item_id IS NOT NULL GROUP BY 1",
    "category_sales_as_of_order": WAREHOUSE
    + "SELECT CASE WHEN p.product_id IS NULL THEN 'unknown' ELSE lower(trim(p.category)) END AS category, "
    "count(*) AS order_lines, CAST(sum(w.quantity) AS BIGINT) AS units, "
    "CAST(sum(w.line_amount) AS DECIMAL(22,2)) AS revenue FROM wide w "
    "LEFT JOIN dim_products p ON w.product_id = p.product_id AND p.valid_from <= w.order_timestamp "
    "AND w.order_timestamp < p.valid_to WHERE w.order_item_id IS NOT NULL GROUP BY 1",
    "price_at_order_mismatch": WAREHOUSE
    + "SELECT w.order_item_id, w.product_id, w.order_timestamp, w.unit_price, p.price AS price_at_order FROM wide w "
    "JOIN dim_products p ON w.product_id = p.product_id AND p.valid_from <= w.order_timestamp "
    "AND w.order_timestamp < p.valid_to WHERE w.order_item_id IS NOT NULL AND w.unit_price IS NOT NULL "
    "AND p.price IS NOT NULL AND w.unit_price <> p.price",
    "line_amount_mismatches": WAREHOUSE
    + "SELECT order_item_id, quantity, unit_price, line_amount, "
    "CAST(quantity * unit_price AS DECIMAL(21,2)) AS expected_amount FROM order_items_silver "
    "WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND line_amount IS NOT NULL "
    "AND line_amount <> quantity * unit_price",
    "payment_method_mix": WAREHOUSE
    + "SELECT store_id, method, orders, CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY store_id) AS share "
    "FROM (SELECT store_id, COALESCE(lower(trim(payment_method)), 'unknown') AS method, count(*) AS orders "
    "FROM orders_silver GROUP BY 1, 2)",
    "cdc_apply": """
SELECT customer_id, first_name, last_name, email, phone, city, province, country, is_active,
  change_seq AS last_change_seq, commit_ts AS last_commit_ts
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) AS _rn FROM customer_cdc)
WHERE _rn = 1 AND upper(trim(op)) <> 'DELETE'""",
    "table_as_of": """
SELECT customer_id, first_name, last_name, email, phone, city, province, country, is_active,
  change_seq AS last_change_seq, commit_ts AS last_commit_ts
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) AS _rn FROM customer_cdc
      WHERE commit_ts <= TIMESTAMP '2026-01-01 00:00:00')
WHERE _rn = 1 AND upper(trim(op)) <> 'DELETE'""",
    "cdc_daily_changes": """
SELECT CAST(commit_ts AS DATE) AS day,
  count(*) FILTER (WHERE upper(trim(op)) = 'INSERT') AS inserts,
  count(*) FILTER (WHERE upper(trim(op)) = 'UPDATE') AS updates,
  count(*) FILTER (WHERE upper(trim(op)) = 'DELETE') AS deletes,
  count(*) AS events, count(DISTINCT customer_id) AS keys
FROM (SELECT DISTINCT ON (change_seq) * FROM customer_cdc) GROUP BY 1""",
}


# ------------------------------------------------------------------ loads and tests


def _per_table(template) -> str:
    return "\nUNION ALL\n".join(template(e) for e in ENTITIES)


def _tiebreak(e: Entity) -> str:
    rest = [c for c in e.columns if c not in (e.key, "updated_timestamp")]
    return ", ".join(f"{c} DESC NULLS LAST" for c in rest)


_CUST = next(e for e in ENTITIES if e.name == "customers")


def _full_refresh(e: Entity) -> str:
    """Latest row per key over every delivery, back-dated to its creation time."""
    return f"""
SELECT {', '.join(e.columns)}, created_timestamp AS snapshot_updated_at,
  TIMESTAMP '{SCHEDULE[-1].run_ts}' AS processed_at
FROM (SELECT *, row_number() OVER (PARTITION BY {e.key} ORDER BY updated_timestamp DESC NULLS LAST,
      ingested_at DESC NULLS LAST, {_tiebreak(e)}) AS _rn FROM {e.table})
WHERE _rn = 1"""


EXPECTED_SQL["silver_customers_full_refresh"] = _full_refresh(_CUST)
EXPECTED_SQL["silver_employees_full_refresh"] = _full_refresh(next(e for e in ENTITIES if e.name == "employees"))

EXPECTED_SQL["rebuild_hidden_title_changes"] = WAREHOUSE + f""",
rebuilt AS ({_full_refresh(next(e for e in ENTITIES if e.name == "employees"))}),
marked AS (
  SELECT employee_id, CASE WHEN lag(1) OVER w IS NOT NULL AND lag(job_title) OVER w IS DISTINCT FROM job_title
    THEN 1 ELSE 0 END AS c
  FROM dim_employees WINDOW w AS (PARTITION BY employee_id ORDER BY valid_from NULLS FIRST, valid_to NULLS FIRST)),
per_key AS (
  SELECT employee_id, count(*) AS history_versions, CAST(sum(c) AS BIGINT) AS title_changes
  FROM marked GROUP BY employee_id HAVING sum(c) > 0)
SELECT p.employee_id, p.history_versions, p.title_changes, r.job_title AS rebuilt_job_title
FROM per_key p LEFT JOIN rebuilt r ON p.employee_id = r.employee_id"""

EXPECTED_SQL["high_watermark"] = WAREHOUSE + _per_table(
    lambda e: f"SELECT '{e.table}' AS table_name, CAST(run AS INTEGER) AS run, wm AS watermark FROM {e.name}_marks"
)

EXPECTED_SQL["incremental_intake"] = WAREHOUSE + _per_table(
    lambda e: f"""SELECT '{e.table}' AS table_name, CAST(m.run AS INTEGER) AS run,
  count(b.{e.key}) AS rows_read,
  count(b.{e.key}) FILTER (WHERE m.wm IS NULL OR b.updated_timestamp > m.wm) AS rows_admitted,
  count(b.{e.key}) FILTER (WHERE m.wm IS NOT NULL AND b.updated_timestamp <= m.wm) AS rows_late,
  count(b.{e.key}) FILTER (WHERE m.wm IS NOT NULL AND b.updated_timestamp IS NULL) AS rows_null_ts,
  (SELECT count(*) FROM {e.name}_written w WHERE w.run = m.run) AS keys_written
FROM {e.name}_marks m LEFT JOIN {e.table} b ON b.ingest_batch = m.batch GROUP BY m.run"""
)

EXPECTED_SQL["silver_change_history"] = WAREHOUSE + _per_table(
    lambda e: f"""SELECT '{e.table}' AS table_name, CAST(m.run AS INTEGER) AS run,
  count(x.{e.key}) FILTER (WHERE x.run = m.run AND x.first_run = m.run) AS rows_inserted,
  count(x.{e.key}) FILTER (WHERE x.run = m.run AND x.first_run < m.run) AS rows_updated,
  CAST(0 AS BIGINT) AS rows_deleted,
  count(DISTINCT x.{e.key}) FILTER (WHERE x.first_run <= m.run) AS rows_after
FROM {e.name}_marks m LEFT JOIN (
  SELECT {e.key}, run, min(run) OVER (PARTITION BY {e.key}) AS first_run FROM {e.name}_written) x
  ON x.first_run <= m.run
GROUP BY m.run"""
)

_NOT_NULL = {
    "customers": ("customer_id", "snapshot_updated_at"),
    "employees": ("employee_id", "store_id"),
    "products": ("product_id", "snapshot_updated_at"),
    "stores": ("store_id", "snapshot_updated_at"),
    "orders": ("order_id", "customer_id", "store_id"),
    "order_items": ("order_item_id", "order_id", "product_id"),
}
_KEYS = {e.name: e.key for e in ENTITIES}
_RELS = (
    ("employees", "store_id", "stores"),
    ("orders", "customer_id", "customers"),
    ("orders", "store_id", "stores"),
    ("order_items", "order_id", "orders"),
    ("order_items", "product_id", "products"),
)


def _technical_tests() -> str:
    parts = []
    for model, cols in _NOT_NULL.items():
        for c in cols:
            parts.append(
                f"SELECT '{model}' AS model, '{c}' AS column_name, 'not_null' AS test, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {model}_silver"
            )
        k = _KEYS[model]
        parts.append(
            f"SELECT '{model}', '{k}', 'unique', (SELECT count(*) FROM (SELECT {k} FROM {model}_silver "
            f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1))"
        )
    for child, col, parent in _RELS:
        parts.append(
            f"SELECT '{child}', '{col}', 'relationships', (SELECT count(*) FROM {child}_silver c "
            f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent}_silver p "
            f"WHERE p.{_KEYS[parent]} = c.{col}))"
        )
    body = "\nUNION ALL ".join(parts)
    return f"SELECT *, CASE WHEN violations = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({body})"


EXPECTED_SQL["silver_technical_tests"] = WAREHOUSE + _technical_tests()

EXPECTED_SQL["orphan_keys"] = WAREHOUSE + "\nUNION ALL\n".join(
    f"""SELECT '{child}.{col} -> {parent}' AS relationship, c.{col} AS key_value, count(*) AS child_rows
FROM {child}_silver c WHERE c.{col} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {parent}_silver p WHERE p.{_KEYS[parent]} = c.{col})
GROUP BY c.{col}"""
    for child, col, parent in _RELS
)


def _verdict(name: str, severity: str, count_sql: str, with_severity: bool = True) -> str:
    status = "'pass'" if severity == "error" else "'pass'"
    bad = "'fail'" if severity == "error" else "'warn'"
    sev = f"'{severity}' AS severity, " if with_severity else ""
    return (
        f"SELECT '{name}' AS test, {sev}v AS violations, CASE WHEN v = 0 THEN {status} ELSE {bad} END AS status "
        f"FROM (SELECT ({count_sql}) AS v)"
    )


EXPECTED_SQL["silver_business_tests"] = WAREHOUSE + "\nUNION ALL ".join(
    [
        _verdict(
            "wide_keys",
            "warn",
            "SELECT count(*) FROM wide WHERE order_id IS NULL OR product_id IS NULL OR store_id IS NULL "
            "OR order_item_id IS NULL OR customer_id IS NULL",
        ),
        _verdict(
            "wide_grain",
            "error",
            "SELECT count(*) FROM (SELECT 1 FROM wide GROUP BY order_id, order_item_id HAVING count(*) > 1)",
        ),
        _verdict(
            "order_totals",
            "error",
            "SELECT count(*) FROM (SELECT round(max(total_amount), 2) AS t, round(sum(line_amount), 2) AS s "
            "FROM wide GROUP BY order_id) WHERE t <> s",
        ),
    ]
)

_OVERLAP = """SELECT {key} AS k, valid_from, valid_to, lead(valid_from) OVER (
  PARTITION BY {key} ORDER BY valid_from NULLS FIRST) AS next_valid_from FROM dim_{name}"""

EXPECTED_SQL["gold_dimension_tests"] = WAREHOUSE + "\nUNION ALL ".join(
    [
        _verdict(
            "one_current",
            "error",
            f"SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE valid_to = {OPEN_END} "
            "GROUP BY customer_id HAVING count(*) <> 1)",
            with_severity=False,
        ),
        _verdict(
            "no_overlap",
            "error",
            "SELECT count(*) FROM (" + _OVERLAP.format(key="customer_id", name="customers") + ") "
            "WHERE valid_to > next_valid_from",
            with_severity=False,
        ),
    ]
)

_DIM_KEYS = {
    "customers": "customer_id",
    "employees": "employee_id",
    "products": "product_id",
    "stores": "store_id",
    "orders": "order_id",
}

EXPECTED_SQL["dimension_overlaps"] = WAREHOUSE + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dimension, CAST(k AS BIGINT) AS business_key, valid_from, valid_to, next_valid_from "
    f"FROM ({_OVERLAP.format(key=key, name=name)}) WHERE valid_to > next_valid_from"
    for name, key in _DIM_KEYS.items()
)

EXPECTED_SQL["open_version_counts"] = WAREHOUSE + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dimension, CAST({key} AS BIGINT) AS business_key, "
    f"count(*) FILTER (WHERE valid_to = {OPEN_END}) AS open_versions, count(*) AS total_versions "
    f"FROM dim_{name} GROUP BY {key} HAVING count(*) FILTER (WHERE valid_to = {OPEN_END}) <> 1"
    for name, key in _DIM_KEYS.items()
)

EXPECTED_SQL["order_status_transitions"] = WAREHOUSE + """
SELECT order_status AS from_status, nxt AS to_status, count(*) AS transitions FROM (
  SELECT order_status, lead(order_status) OVER w AS nxt, lead(1) OVER w AS has_next FROM dim_orders
  WINDOW w AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST, valid_to NULLS FIRST))
WHERE has_next IS NOT NULL GROUP BY 1, 2"""

EXPECTED_SQL["customer_change_counts"] = WAREHOUSE + """
SELECT customer_id, count(*) AS versions,
  CAST(sum(CASE WHEN has_prev IS NOT NULL AND prev_city IS DISTINCT FROM customer_city THEN 1 ELSE 0 END) AS BIGINT)
    AS city_changes,
  CAST(sum(CASE WHEN has_prev IS NOT NULL AND prev_name IS DISTINCT FROM customer_last_name THEN 1 ELSE 0 END)
    AS BIGINT) AS name_changes
FROM (SELECT customer_id, customer_city, customer_last_name, lag(1) OVER w AS has_prev,
        lag(customer_city) OVER w AS prev_city, lag(customer_last_name) OVER w AS prev_name FROM dim_customers
      WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST, valid_to NULLS FIRST))
GROUP BY customer_id"""

EXPECTED_SQL["store_transfer_history"] = WAREHOUSE + """
SELECT employee_id, prev_store AS from_store_id, store_id AS to_store_id, valid_from AS transferred_at,
  prev_sk AS from_employee_sk, employee_sk AS to_employee_sk
FROM (SELECT employee_id, employee_sk, store_id, valid_from, lag(1) OVER w AS has_prev,
        lag(store_id) OVER w AS prev_store, lag(employee_sk) OVER w AS prev_sk FROM dim_employees
      WINDOW w AS (PARTITION BY employee_id ORDER BY valid_from NULLS FIRST, valid_to NULLS FIRST))
WHERE has_prev IS NOT NULL AND prev_store IS DISTINCT FROM store_id"""

EXPECTED_SQL["store_headcount_as_of"] = WAREHOUSE + """
SELECT store_id, count(*) AS headcount, CAST(sum(salary) AS DECIMAL(20,2)) AS payroll FROM dim_employees
WHERE valid_from <= TIMESTAMP '2026-06-30 00:00:00' AND TIMESTAMP '2026-06-30 00:00:00' < valid_to
  AND upper(trim(employee_is_active)) = 'Y'
GROUP BY store_id"""

EXPECTED_SQL["unknown_member_rate"] = WAREHOUSE + """,
om AS (SELECT order_id, max(CAST(date_trunc('month', order_timestamp) AS DATE)) AS month FROM wide GROUP BY 1),
fm AS (SELECT om.month, f.* FROM fact f LEFT JOIN om USING (order_id)),
agg AS (SELECT month, count(*) AS fact_lines,
  count(*) FILTER (WHERE customer_sk = 'UNKNOWN') AS c, count(*) FILTER (WHERE product_sk = 'UNKNOWN') AS p,
  count(*) FILTER (WHERE store_sk = 'UNKNOWN') AS s FROM fm GROUP BY month)
SELECT month, 'customer' AS dimension, fact_lines, c AS unknown_lines, c / fact_lines AS unknown_share FROM agg
UNION ALL SELECT month, 'product', fact_lines, p, p / fact_lines FROM agg
UNION ALL SELECT month, 'store', fact_lines, s, s / fact_lines FROM agg""".replace(
    "WITH ", "WITH ", 1
)

EXPECTED_SQL["monthly_cohort_retention"] = WAREHOUSE + """,
act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_timestamp) AS DATE) AS m FROM orders_silver
        WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL),
coh AS (SELECT customer_id, min(m) AS cohort FROM act GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT c.cohort AS cohort_month, CAST(date_diff('month', c.cohort, a.m) AS INTEGER) AS month_offset,
  count(*) AS active_customers, s.cohort_size, count(*) / s.cohort_size AS retention
FROM act a JOIN coh c USING (customer_id) JOIN sizes s ON s.cohort = c.cohort
GROUP BY 1, 2, s.cohort_size"""

EXPECTED_SQL["basket_pair_counts"] = WAREHOUSE + """,
basket AS (SELECT DISTINCT order_id, product_id FROM order_items_silver
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM basket x JOIN basket y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 3"""

EXPECTED_SQL["gold_fact_tests"] = WAREHOUSE + "\nUNION ALL ".join(
    [
        _verdict(
            "fact_grain",
            "error",
            "SELECT count(*) FROM (SELECT 1 FROM fact GROUP BY order_item_id HAVING count(*) > 1)",
            with_severity=False,
        )
    ]
    + [
        _verdict(
            f"{dim[:-1]}_temporal",
            "error",
            f"""SELECT count(*) FROM fact f JOIN (
  SELECT w.order_item_id, COALESCE(d.{dim[:-1]}_sk, 'UNKNOWN') AS expected FROM wide w
  LEFT JOIN dim_{dim} d ON w.{dim[:-1]}_id = d.{dim[:-1]}_id AND d.valid_from <= w.order_timestamp
    AND w.order_timestamp < d.valid_to
  WHERE w.order_item_id IS NOT NULL) e ON f.order_item_id = e.order_item_id
WHERE f.{dim[:-1]}_sk IS DISTINCT FROM e.expected""",
            with_severity=False,
        )
        for dim in ("customers", "products", "stores")
    ]
)

_COMPARED = (
    "first_name, last_name, email, phone, city, province, country, created_timestamp, updated_timestamp, is_active"
)


def _state_at(name: str, key: str, run: int) -> str:
    return (
        f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY run DESC) AS _rn "
        f"FROM {name}_staged WHERE run <= {run}) WHERE _rn = 1)"
    )


_CMP = [c.strip() for c in _COMPARED.split(",")]
EXPECTED_SQL["change_feed"] = (
    WAREHOUSE
    + f""",
bef AS {_state_at('customers', 'customer_id', SCHEDULE[1].number)},
aft AS {_state_at('customers', 'customer_id', SCHEDULE[2].number)}
SELECT 'insert' AS change_type, a.customer_id, {', '.join('a.' + c for c in _CMP)} FROM aft a
  WHERE NOT EXISTS (SELECT 1 FROM bef b WHERE b.customer_id = a.customer_id)
UNION ALL SELECT 'delete', b.customer_id, {', '.join('b.' + c for c in _CMP)} FROM bef b
  WHERE NOT EXISTS (SELECT 1 FROM aft a WHERE a.customer_id = b.customer_id)
UNION ALL SELECT 'update_preimage', b.customer_id, {', '.join('b.' + c for c in _CMP)} FROM bef b
  JOIN aft a ON a.customer_id = b.customer_id WHERE {' OR '.join(f'a.{c} IS DISTINCT FROM b.{c}' for c in _CMP)}
UNION ALL SELECT 'update_postimage', a.customer_id, {', '.join('a.' + c for c in _CMP)} FROM bef b
  JOIN aft a ON a.customer_id = b.customer_id WHERE {' OR '.join(f'a.{c} IS DISTINCT FROM b.{c}' for c in _CMP)}"""
)

_LIMITS = {
    "customers": {"first_name": 100, "last_name": 100, "email": 255, "phone": 50, "city": 100,
                  "province": 100, "country": 100, "is_active": 1},
    "stores": {"store_name": 255, "city": 100, "province": 100, "country": 100, "is_active": 1},
    "products": {"product_name": 255, "category": 100, "brand": 100, "is_active": 1},
    "employees": {"first_name": 100, "last_name": 100, "email": 255, "job_title": 100, "is_active": 1},
    "orders": {"payment_method": 50, "order_status": 50, "is_active": 1},
    "order_items": {"is_active": 1},
}


def _violations(e: Entity) -> str:
    parts = [
        f"SELECT '{e.table}' AS table_name, {e.key} AS key_value, ingest_batch, 'dup_key' AS rule, "
        f"'{e.key}' AS column_name, count(*) AS n_rows FROM {e.table} GROUP BY {e.key}, ingest_batch "
        f"HAVING count(*) > 1"
    ]
    for c, limit in _LIMITS[e.name].items():
        parts.append(
            f"SELECT '{e.table}', {e.key}, ingest_batch, 'too_long', '{c}', count(*) FROM {e.table} "
            f"WHERE length({c}) > {limit} GROUP BY {e.key}, ingest_batch"
        )
    return "\nUNION ALL ".join(parts)


EXPECTED_SQL["source_constraint_violations"] = _per_table(_violations)

EXPECTED_SQL["source_freshness"] = (
    "SELECT table_name, newest, date_diff('second', newest, TIMESTAMP '2026-09-07 00:00:00') AS age_seconds, "
    "CASE WHEN newest IS NULL OR date_diff('second', newest, TIMESTAMP '2026-09-07 00:00:00') > 86400 THEN 'error' "
    "WHEN date_diff('second', newest, TIMESTAMP '2026-09-07 00:00:00') > 43200 THEN 'warn' ELSE 'pass' END AS status "
    "FROM ("
    + " UNION ALL ".join(f"SELECT '{e.table}' AS table_name, max(ingested_at) AS newest FROM {e.table}" for e in ENTITIES)
    + " UNION ALL SELECT 'customer_cdc', max(commit_ts) FROM customer_cdc)"
)

_CDC_COLS = (
    "change_seq, customer_id, op, commit_ts, first_name, last_name, email, phone, city, province, country, is_active"
)
EXPECTED_SQL["redelivered_rows"] = (
    _per_table(
        lambda e: f"SELECT '{e.table}' AS table_name, {e.key} AS key_value, ingest_batch, count(*) AS copies "
        f"FROM {e.table} GROUP BY ALL HAVING count(*) > 1".replace(
            "GROUP BY ALL", f"GROUP BY {', '.join(e.columns)}, ingest_batch, ingested_at"
        )
    )
    + f"\nUNION ALL SELECT 'customer_cdc', change_seq, CAST(NULL AS INTEGER), count(*) FROM customer_cdc "
    f"GROUP BY {_CDC_COLS} HAVING count(*) > 1"
)

EXPECTED_SQL["relational_round_trip"] = _per_table(
    lambda e: f"SELECT '{e.table}' AS table_name, {e.key} AS key_value, md5(concat_ws('||', "
    + ", ".join(f"CAST({c} AS VARCHAR)" for c in e.columns)
    + f")) AS row_hash FROM {e.table}"
)

EXPECTED_SQL["compact"] = (
    WAREHOUSE
    + "SELECT order_timestamp, order_id, order_item_id, customer_id, product_id, store_id, quantity, line_amount "
    "FROM wide"
)

EXPECTED_SQL["customer_join_broadcast"] = EXPECTED_SQL["wide_customer_join"]
EXPECTED_SQL["customer_join_merge"] = EXPECTED_SQL["wide_customer_join"]

EXPECTED_SQL["order_item_history"] = (
    WAREHOUSE
    + ","
    + _dim_ctes(
        "order_items",
        "order_item_id",
        "updated_timestamp",
        "order_item_id, order_id, product_id, quantity, unit_price, line_amount, is_active, updated_timestamp",
    )
    + "\nSELECT order_item_id, order_id, product_id, quantity, unit_price, line_amount, is_active, "
    "updated_timestamp, valid_from, valid_to FROM dim_order_items"
)

EXPECTED_SQL["lost_changes"] = _per_table(
    lambda e: f"""SELECT '{e.table}' AS table_name, b.{e.key} AS key_value, any_value(s.{e.key}) IS NOT NULL AS in_silver,
      any_value(s.updated_timestamp) AS silver_updated_at, any_value(newest) AS newest_delivered_at,
      min(b.ingest_batch) FILTER (b.updated_timestamp IS NOT DISTINCT FROM newest) AS delivered_in
    FROM (SELECT *, max(updated_timestamp) OVER (PARTITION BY {e.key}) AS newest FROM {e.table}) b
    LEFT JOIN ({WAREHOUSE} SELECT * FROM {e.name}_silver) s ON b.{e.key} = s.{e.key}
    GROUP BY b.{e.key}
    HAVING any_value(s.{e.key}) IS NULL OR any_value(newest) IS NOT NULL
      AND (any_value(s.updated_timestamp) IS NULL OR any_value(s.updated_timestamp) < any_value(newest))"""
)

EXPECTED_SQL["price_change_effect"] = (
    WAREHOUSE
    + """, versions AS (
      SELECT product_id, valid_from AS changed_at, price AS new_price,
        lag(price) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS old_price FROM dim_products),
    near AS (
      SELECT v.*, w.product_id AS sold, w.order_timestamp >= v.changed_at AS later, w.quantity, w.line_amount
      FROM versions v LEFT JOIN wide w ON v.product_id = w.product_id
        AND w.order_timestamp >= v.changed_at - INTERVAL 28 DAY AND w.order_timestamp < v.changed_at + INTERVAL 28 DAY
      WHERE v.old_price <> v.new_price)
    SELECT product_id, changed_at, old_price, new_price,
      count(sold) FILTER (NOT later), count(sold) FILTER (later),
      coalesce(sum(quantity) FILTER (NOT later), 0), coalesce(sum(quantity) FILTER (later), 0),
      coalesce(sum(line_amount) FILTER (NOT later), 0), coalesce(sum(line_amount) FILTER (later), 0)
    FROM near GROUP BY ALL"""
)

EXPECTED_SQL["sales_cube"] = (
    WAREHOUSE
    + """, sold AS (
      SELECT f.*,
        CASE WHEN f.customer_sk = 'UNKNOWN' THEN 'unknown' ELSE lower(trim(c.customer_country)) END AS country,
        CASE WHEN f.product_sk = 'UNKNOWN' THEN 'unknown' ELSE lower(trim(p.category)) END AS category,
        CASE WHEN f.store_sk = 'UNKNOWN' THEN 'unknown' ELSE lower(trim(s.store_province)) END AS province
      FROM fact f LEFT JOIN dim_customers c ON f.customer_sk = c.customer_sk
      LEFT JOIN dim_products p ON f.product_sk = p.product_sk LEFT JOIN dim_stores s ON f.store_sk = s.store_sk
      WHERE f.order_item_id IS NOT NULL)
    SELECT concat_ws(',', CASE WHEN grouping(country) = 0 THEN 'customer_country' END,
        CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(province) = 0 THEN 'store_province' END),
      country, category, province, count(*), count(DISTINCT customer_id), CAST(sum(quantity) AS BIGINT),
      CAST(sum(line_amount) AS DECIMAL(22,2))
    FROM sold GROUP BY CUBE (country, category, province)"""
)


def _repaired(name: str, prefix: str, key: str) -> str:
    """All delivered versions of a key, and the history that keys without change times have."""
    in_order = f"OVER (PARTITION BY {key} ORDER BY updated_timestamp)"
    return f"""
    {name}_versions AS (
      SELECT {key}, {_sk(key)} AS sk,
        CASE WHEN lag(updated_timestamp) {in_order} IS NULL THEN least(updated_timestamp, created) ELSE updated_timestamp END AS since,
        coalesce(lead(updated_timestamp) {in_order}, {OPEN_END}) AS until
      FROM (SELECT {key}, updated_timestamp, min(min(created_timestamp)) OVER (PARTITION BY {key}) AS created
        FROM shop_{name} GROUP BY {key}, updated_timestamp) WHERE updated_timestamp IS NOT NULL
      UNION ALL SELECT {key}, {prefix}_sk, valid_from, valid_to FROM dim_{name}
      WHERE {key} NOT IN (SELECT {key} FROM shop_{name} WHERE updated_timestamp IS NOT NULL))"""


EXPECTED_SQL["history_repair"] = (
    WAREHOUSE
    + ","
    + ",".join(_repaired(f"{p}s", p, f"{p}_id") for p in ("customer", "product", "store"))
    + """, repaired AS (
      SELECT w.order_item_id, coalesce(c.sk, 'UNKNOWN') AS customer_sk, coalesce(p.sk, 'UNKNOWN') AS product_sk,
        coalesce(s.sk, 'UNKNOWN') AS store_sk
      FROM wide w
      LEFT JOIN customers_versions c ON w.customer_id = c.customer_id AND w.order_timestamp >= c.since AND w.order_timestamp < c.until
      LEFT JOIN products_versions p ON w.product_id = p.product_id AND w.order_timestamp >= p.since AND w.order_timestamp < p.until
      LEFT JOIN stores_versions s ON w.store_id = s.store_id AND w.order_timestamp >= s.since AND w.order_timestamp < s.until)
    SELECT f.order_item_id, f.order_id, f.customer_sk, r.customer_sk, f.product_sk, r.product_sk, f.store_sk, r.store_sk
    FROM fact f JOIN repaired r ON f.order_item_id = r.order_item_id
    WHERE f.customer_sk <> r.customer_sk OR f.product_sk <> r.product_sk OR f.store_sk <> r.store_sk"""
)
