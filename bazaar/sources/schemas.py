"""Declared schemas of the raw marketplace tables and the load ledger."""

from __future__ import annotations

import re

from pyspark.sql.types import StructType

# Raw table name -> Spark DDL of its columns, in file order.
RAW_SCHEMAS: dict[str, str] = {
    "customers_raw": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"
    ),
    "orders_raw": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz"
    ),
    "order_items_raw": (
        "order_id string, order_item_id bigint, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(18,2), freight_value decimal(18,2)"
    ),
    "order_payments_raw": (
        "order_id string, payment_sequential bigint, payment_type string, "
        "payment_installments bigint, payment_value decimal(18,2)"
    ),
    "order_reviews_raw": (
        "review_id string, order_id string, review_score bigint, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz"
    ),
    "products_raw": (
        "product_id string, product_category_name string, product_name_lenght double, "
        "product_description_lenght double, product_photos_qty bigint, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double"
    ),
    "sellers_raw": (
        "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string"
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Audit table of load attempts, one row per attempt.
LEDGER_SCHEMA = (
    "load_id string, table_name string, source_file string, rows_loaded bigint, "
    "load_timestamp timestamp_ntz, file_hash string, status string"
)

# Landing folder manifest: one row per arrived CSV file, with its text.
LANDING_SCHEMA = (
    "file_id bigint, path string, arrived_at timestamp_ntz, size_bytes bigint, content string"
)


def raw_schema(table: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[table])


def ddl_columns(ddl: str) -> list[str]:
    """Column names of a DDL string, without needing a Spark session."""
    parts = re.split(r",\s*(?![^()]*\))", ddl)
    return [p.strip().split(" ")[0] for p in parts if p.strip()]
