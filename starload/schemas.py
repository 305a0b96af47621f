"""Declared layout of the star schema and of the source extract.

Each target column carries its Spark type plus the rules the warehouse
declares for it: a text width (``varchar(n)``), ``NOT NULL`` and the primary
key. Loads keep text whole and store it as ``string``; the declared widths and
rules are checked by ``operators.quality.check_constraints`` instead of being
enforced by truncation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str                 # Spark SQL type name
    width: int | None = None  # declared varchar(n), checked not enforced
    not_null: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: str | None = None          # declared primary key
    sort_key: str | None = None     # warehouse sort key
    dist_key: str | None = None     # distribution key (None: replicated)
    replicated: bool = False        # small dimension copied to every node
    extra: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return struct_of(", ".join(f"{c.name} {c.type}" for c in self.columns))

    def ddl_columns(self, skip: tuple[str, ...] = ()) -> str:
        return ", ".join(f"`{c.name}` {c.type}" for c in self.columns if c.name not in skip)


_SIMPLE_TYPES = {
    "bigint": T.LongType, "int": T.IntegerType, "double": T.DoubleType,
    "string": T.StringType, "boolean": T.BooleanType, "date": T.DateType,
    "timestamp": T.TimestampType, "timestamp_ntz": T.TimestampNTZType,
}


def data_type(name: str) -> T.DataType:
    """A Spark type from its SQL name (simple types and ``decimal(p,s)``)."""
    name = name.strip().lower()
    if name.startswith("decimal"):
        p, s = name[name.index("(") + 1:name.index(")")].split(",")
        return T.DecimalType(int(p), int(s))
    return _SIMPLE_TYPES[name]()


def struct_of(ddl: str) -> T.StructType:
    """A schema from ``name type, ...`` text; needs no running session."""
    fields = []
    depth, start = 0, 0
    parts = []
    for i, ch in enumerate(ddl):
        depth += ch == "("
        depth -= ch == ")"
        if ch == "," and depth == 0:
            parts.append(ddl[start:i])
            start = i + 1
    parts.append(ddl[start:])
    for part in parts:
        name, type_name = part.strip().split(None, 1)
        fields.append(T.StructField(name.strip("`"), data_type(type_name)))
    return T.StructType(fields)


def _c(name, type_, width=None, not_null=False):
    return ColumnSpec(name, type_, width, not_null)


# The five warehouse targets, in declared column order.
PRODUCT_DIM = TableSpec(
    "product_dim",
    (
        _c("product_id", "bigint"),
        _c("name", "string", 22),
        _c("supplier_id", "bigint"),
        _c("category_id", "bigint"),
        _c("quantity_per_unit", "int"),
        _c("unit_price", "decimal(10,0)"),
        _c("category_name", "string", 50),
        _c("description", "string", 100),
        _c("image_url", "string", 100),
    ),
    key="product_id", sort_key="product_id", replicated=True,
)

SUPPLIER_DIM = TableSpec(
    "supplier_dim",
    (
        _c("supplier_id", "bigint"),
        _c("name", "string", 25),
        _c("address", "string", 25),
        _c("city", "string", 10),
        _c("state", "string", 12),
        _c("country", "string", 12),
        _c("phone", "string", 15),
    ),
    key="supplier_id", sort_key="supplier_id", replicated=True,
)

CUSTOMER_DIM = TableSpec(
    "customer_dim",
    (
        _c("cust_id", "bigint"),
        _c("name", "string", 25),
        _c("mktsegment", "string", 50),
        _c("site_id", "bigint"),
        _c("address", "string", 25),
        _c("city", "string", 10),
        _c("state", "string", 12),
        _c("country", "string", 12),
        _c("phone", "string", 15),
    ),
    key="cust_id", sort_key="cust_id", replicated=True,
)

SALES_ORDER_FACT = TableSpec(
    "sales_order_fact",
    (
        _c("order_id", "bigint"),
        _c("site_id", "bigint"),
        _c("order_date", "timestamp_ntz"),
        _c("date_key", "string", 10),
        _c("ship_mode", "string", 10),
        _c("line_id", "bigint"),
        _c("line_number", "int"),
        _c("quantity", "int"),
        _c("product_id", "bigint"),
        _c("unit_price", "decimal(10,2)"),
        _c("discount", "decimal(10,2)"),
        _c("supply_cost", "decimal(10,2)"),
        _c("tax", "decimal(10,2)"),
        _c("extended_price", "decimal(10,2)"),
        _c("profit", "decimal(10,2)"),
    ),
    sort_key="date_key", dist_key="product_id",
)

DATE_DIM = TableSpec(
    "date_dim",
    (
        _c("date_key", "string", 10, True),
        _c("year", "int", None, True),
        _c("month", "int", None, True),
        _c("day", "int", None, True),
        _c("monthname", "string", 16, True),
        _c("weekday", "string", 16, True),
        _c("dayofyear", "int", None, True),
        _c("weeknumber", "int", None, True),
        _c("dayofweek", "int", None, True),
    ),
    key="date_key", sort_key="date_key", replicated=True,
)

STAR_TABLES = (PRODUCT_DIM, SUPPLIER_DIM, CUSTOMER_DIM, SALES_ORDER_FACT, DATE_DIM)
DIMENSIONS = (SUPPLIER_DIM, PRODUCT_DIM, CUSTOMER_DIM, DATE_DIM)
FACT_COLUMNS = SALES_ORDER_FACT.names


# The operational extract: table names and the order of their columns.
SOURCE_TABLES = (
    "sales_order",
    "sales_order_detail",
    "customer_master",
    "customer_site",
    "product",
    "product_category",
    "supplier_master",
)

# Column types of every input table, in stored order.
SOURCE_SCHEMAS_DDL = {
    "sales_order": "order_id bigint, site_id double, order_date timestamp_ntz, "
                   "ship_mode string, updated_at timestamp_ntz",
    "sales_order_detail": "line_id bigint, line_number int, order_id bigint, product_id bigint, "
                          "quantity int, unit_price decimal(12,4), discount decimal(10,2), "
                          "supply_cost decimal(12,4), tax decimal(10,2)",
    "customer_master": "cust_id double, name string, mktsegment string",
    "customer_site": "site_id double, cust_id double, address string, city string, "
                     "state string, country string, phone string",
    "product": "product_id bigint, name string, supplier_id bigint, category_id bigint, "
               "quantity_per_unit int, unit_price decimal(10,2)",
    "product_category": "category_id bigint, category_name string, description string, "
                        "image_url string",
    "supplier_master": "supplier_id bigint, name string, address string, city string, "
                       "state string, country string, phone string",
    "etl_checkpoint": "table_name string, checkpoint string, last_checkpoint string, "
                      "status string",
}

SALES_ORDER_SCHEMA = struct_of(
    "order_id bigint, site_id double, order_date timestamp_ntz, ship_mode string, "
    "updated_at timestamp_ntz")

SALES_ORDER_DETAIL_SCHEMA = struct_of(
    "line_id bigint, line_number int, order_id bigint, product_id bigint, quantity int, "
    "unit_price decimal(12,4), discount decimal(10,2), supply_cost decimal(12,4), "
    "tax decimal(10,2)")

CHECKPOINT_SCHEMA = struct_of(
    "table_name string, checkpoint string, last_checkpoint string, status string")

# Columns of the flight CSV files, in header order; ``yr`` comes from the
# folder name (yr=<year>), not from the files.
FLIGHT_COLUMNS = (
    "quarter", "month", "dayofmonth", "dayofweek", "flightdate", "uniquecarrier",
    "airlineid", "carrier", "tailnum", "flightnum", "origin", "origincityname", "dest",
    "destcityname", "crsdeptime", "deptime", "depdelay", "depdelayminutes", "depdel15",
    "crsarrtime", "arrtime", "arrdelay", "arrdelayminutes", "arrdel15", "cancelled",
    "cancellationcode", "diverted", "crselapsedtime", "actualelapsedtime", "airtime",
    "distance", "carrierdelay", "weatherdelay", "nasdelay", "securitydelay",
    "lateaircraftdelay", "year",
)

FLIGHT_CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FLIGHT_COLUMNS]
    + [T.StructField("yr", T.IntegerType())])

SOURCE_SCHEMAS_DDL["flight_csv"] = ", ".join(
    [f"{c} string" for c in FLIGHT_COLUMNS] + ["yr int"])

# Flight columns that hold numbers written as text.
FLIGHT_NUMERIC_COLUMNS = (
    "depdelay", "depdelayminutes", "depdel15", "arrdelay", "arrdelayminutes", "arrdel15",
    "cancelled", "diverted", "crselapsedtime", "actualelapsedtime", "airtime", "distance",
    "carrierdelay", "weatherdelay", "nasdelay", "securitydelay", "lateaircraftdelay",
)
