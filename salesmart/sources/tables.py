"""Source extracts: declared schemas, readers and de-duplication of repeated deliveries.

Extracts may deliver a row more than once; copies share the identifying
columns listed in ``IDENTITY``.  ``distinct_rows`` keeps one copy per identity
with a map-side partial aggregate, so a row delivered many times is reduced
inside each task before anything is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of each source extract.
SCHEMAS: dict[str, str] = {
    "product": (
        "product_id bigint, name string, product_number string, color string, size string, "
        "product_line string, style string, list_price decimal(19,4), standard_cost decimal(19,4), "
        "sell_start_date timestamp_ntz, sell_end_date timestamp_ntz, modified_date timestamp_ntz"
    ),
    "product_snapshot": (
        "product_id bigint, snapshot_at timestamp_ntz, name string, product_number string, color string, "
        "size string, product_line string, style string, list_price decimal(19,4), "
        "standard_cost decimal(19,4), sell_start_date timestamp_ntz, sell_end_date timestamp_ntz, "
        "modified_date timestamp_ntz"
    ),
    "product_archive": (
        "product_id bigint, snapshot_at timestamp_ntz, name string, product_number string, style string, "
        "list_price decimal(19,4), standard_cost decimal(19,4)"
    ),
    "person": (
        "business_entity_id bigint, person_type string, title string, first_name string, "
        "middle_name string, last_name string, modified_date timestamp_ntz"
    ),
    "sales_person": (
        "business_entity_id bigint, territory_id int, sales_quota decimal(19,4), bonus decimal(19,4), "
        "commission_pct decimal(5,4), modified_date timestamp_ntz"
    ),
    "sales_customer": "customer_id bigint, territory_id bigint, segment string, modified_date timestamp_ntz",
    "sales_territory": "territory_id bigint, name string, country string, territory_group string",
    "sales_order_header": (
        "sales_order_id bigint, revision_number tinyint, order_date timestamp_ntz, due_date timestamp_ntz, "
        "ship_date timestamp_ntz, status tinyint, online_order_flag boolean, purchase_order_number string, "
        "account_number string, customer_id bigint, sales_person_id bigint, sub_total decimal(19,4), "
        "tax_amt decimal(19,4), freight decimal(19,4), total_due decimal(19,4), comment string, "
        "modified_date timestamp_ntz"
    ),
    "sales_order_detail": (
        "sales_order_id bigint, sales_order_detail_id bigint, carrier_tracking_number string, "
        "order_qty smallint, product_id bigint, special_offer_id int, unit_price decimal(19,4), "
        "unit_price_discount decimal(5,4), line_total decimal(25,6), modified_date timestamp_ntz"
    ),
    "product_review": (
        "product_review_id bigint, product_id bigint, reviewer_name string, review_date timestamp_ntz, "
        "rating decimal(2,1), comments string, modified_date timestamp_ntz"
    ),
    "rating_csv_files": "file_name string, received_at timestamp_ntz, content string",
    "rating_json_files": "file_name string, received_at timestamp_ntz, content string",
}

# Columns that identify one delivered row; rows equal in them are copies.
IDENTITY: dict[str, tuple[str, ...]] = {
    "product": ("product_id",),
    "product_snapshot": ("product_id", "snapshot_at"),
    "product_archive": ("product_id", "snapshot_at"),
    "person": ("business_entity_id",),
    "sales_person": ("business_entity_id",),
    "sales_customer": ("customer_id",),
    "sales_territory": ("territory_id",),
    "sales_order_header": ("sales_order_id",),
    "sales_order_detail": ("sales_order_detail_id",),
    "product_review": ("product_review_id",),
    "rating_csv_files": ("file_name",),
    "rating_json_files": ("file_name",),
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one extract stored as Parquet against its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def distinct_rows(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """One row per identity of extract ``name``, optionally projected to ``columns`` first.

    Projecting before de-duplication keeps wide free-text columns out of the
    shuffle; the scan then reads only the projected columns.
    """
    key = list(IDENTITY[name])
    if columns is not None:
        df = df.select(*dict.fromkeys(key + list(columns)))
    return df.dropDuplicates(key)


@dataclass
class Sources:
    """The raw extracts of one data set, as lazily scanned DataFrames."""

    product: DataFrame
    product_snapshot: DataFrame
    person: DataFrame
    sales_person: DataFrame
    sales_order_header: DataFrame
    sales_order_detail: DataFrame
    product_review: DataFrame
    rating_csv_files: DataFrame
    rating_json_files: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, directory: str) -> "Sources":
        """Read every extract from ``{directory}/{name}.parquet``."""
        base = directory.rstrip("/")
        return cls(**{f.name: read_table(spark, f"{base}/{f.name}.parquet", f.name) for f in fields(cls)})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Sources":
        return replace(self, **frames)

    def modified_before(self, cutoff_literal) -> "Sources":
        """The extracts as they stood before ``cutoff``: order rows modified earlier only."""
        return self.replace(
            sales_order_header=self.sales_order_header.where(F.col("modified_date") < cutoff_literal),
            sales_order_detail=self.sales_order_detail.where(F.col("modified_date") < cutoff_literal),
        )

    def delivered_before(self, cutoff_literal) -> "Sources":
        """All extracts as they stood before ``cutoff``: order rows and reviews modified, and rating files received, earlier only."""
        return self.modified_before(cutoff_literal).replace(
            product_review=self.product_review.where(F.col("modified_date") < cutoff_literal),
            rating_csv_files=self.rating_csv_files.where(F.col("received_at") < cutoff_literal),
            rating_json_files=self.rating_json_files.where(F.col("received_at") < cutoff_literal),
        )
