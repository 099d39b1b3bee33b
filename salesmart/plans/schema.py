"""Declared shapes of the warehouse tables: column types, widths, keys and descriptions."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STYLE_COMMENT = "Product style (Women, Men, Universal, Unavailable – if NULL)."

VERSION_COLUMNS = [
    ("effective_date", "timestamp_ntz", False),
    ("expiration_date", "timestamp_ntz", False),
    ("current_status", "string", False),
]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: list  # (name, type, nullable)
    key: tuple
    widths: dict = field(default_factory=dict)  # column -> characters, or "smallint"
    comments: dict = field(default_factory=dict)
    defaults: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c[0] for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c[0] for c in self.columns if not c[2]]

    def ddl(self) -> str:
        return ", ".join(f"{n} {t}" for n, t, _ in self.columns)

    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl())


STG_PRODUCT_RATING = TableSpec(
    "stg_product_rating",
    [("product_id", "bigint", False), ("rating", "decimal(2,1)", False)],
    key=(),
)

DIM_DATE = TableSpec(
    "dim_date",
    [
        ("date_key", "int", False), ("date", "timestamp_ntz", False), ("month", "tinyint", False),
        ("quarter", "tinyint", False), ("year", "smallint", False), ("fiscal_year", "smallint", False),
        ("quarter_fiscal_year", "tinyint", False), ("strategy_cycle", "tinyint", False),
    ],
    key=("date_key",),
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    [
        ("product_key", "int", False), ("product_name", "string", False), ("product_number", "string", False),
        ("days_on_the_market", "smallint", False), ("average_rating", "decimal(4,2)", True),
        ("profit_margin", "decimal(19,4)", False), ("product_style", "string", False),
    ] + VERSION_COLUMNS,
    key=("product_key",),
    widths={"product_name": 50, "product_number": 25, "product_style": 11, "days_on_the_market": "smallint"},
    comments={"product_style": STYLE_COMMENT},
    defaults={"expiration_date": "9999-12-31 00:00:00", "current_status": "Current"},
)

DIM_SALES_ASSOCIATE = TableSpec(
    "dim_sales_associate",
    [
        ("sales_associate_key", "int", False), ("last_name", "string", False), ("first_name", "string", False),
        ("commission", "string", False), ("sales_year", "smallint", False), ("total_sales", "decimal(19,4)", False),
        ("total_sales_previous_year", "decimal(19,4)", True), ("change_in_sales", "decimal(19,4)", True),
        ("change_in_sales_percentage", "string", True), ("difference", "string", True),
    ] + VERSION_COLUMNS,
    key=("sales_associate_key",),
    widths={"last_name": 50, "first_name": 50, "commission": 10, "change_in_sales_percentage": 10, "difference": 3},
    defaults={"expiration_date": "9999-12-31 00:00:00", "current_status": "Current"},
)

FACT_SALE = TableSpec(
    "fact_sale",
    [
        ("sale_id", "int", False), ("order_qty", "smallint", False), ("gross_discount", "decimal(19,4)", False),
        ("profit_margin", "decimal(19,4)", False), ("date_key", "int", False), ("product_key", "int", False),
        ("sales_associate_key", "int", True),
    ],
    key=("sale_id",),
    widths={"order_qty": "smallint"},
)

TABLES = [STG_PRODUCT_RATING, DIM_DATE, DIM_PRODUCT, DIM_SALES_ASSOCIATE, FACT_SALE]
BY_NAME = {t.name: t for t in TABLES}


def conform(df: DataFrame, spec: TableSpec, strict: bool = True) -> DataFrame:
    """Select the spec's columns in order, converted to the declared types, with descriptions attached.

    A value that doesn't fit its type stops the job, or becomes null if not ``strict``.
    """
    cols = []
    for name, dtype, _ in spec.columns:
        c = F.col(name).cast(dtype) if strict else F.col(name).try_cast(dtype)
        if name in spec.comments:
            c = c.alias(name, metadata={"comment": spec.comments[name]})
        else:
            c = c.alias(name)
        cols.append(c)
    return df.select(*cols)


def with_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` with the spec's default in each column that it leaves out; a null in a given column stays null."""
    types = {name: dtype for name, dtype, _ in spec.columns}
    return df.withColumns({c: F.lit(value).cast(types[c]) for c, value in spec.defaults.items() if c not in df.columns})
