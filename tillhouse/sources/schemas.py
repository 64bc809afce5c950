"""Schema definitions for all source entities and input tables."""

from dataclasses import dataclass

TEXT = "string"
TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A column definition. The typed load truncates strings to ``max_length`` characters."""

    name: str
    data_type: str
    max_length: int | None = None


BATCH_FIELDS = (
    Field("_source", TEXT, 50),
    Field("_batch_id", TEXT, 50),
    Field("_ingested_at", TIME),
)


@dataclass(frozen=True)
class Entity:
    """A source entity that the shop resends on every extract. ``key`` is the business key that identifies a record."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """The business columns, without batch metadata."""
        return [field.name for field in self.fields]

    @property
    def record_fields(self) -> tuple[Field, ...]:
        """All fields of a landed record: business fields plus batch metadata."""
        return (*self.fields, *BATCH_FIELDS)

    @property
    def raw_schema(self) -> str:
        """The schema of the entity's raw table, as a DDL string."""
        return ", ".join(
            [
                *(f"{field.name} {field.data_type}" for field in self.record_fields),
                "ingestion_date date",
            ]
        )


ORDERS = Entity(
    "orders",
    key=("order_id", "order_item_id"),
    fields=(
        Field("order_id", TEXT, 50),
        Field("customer_id", TEXT, 50),
        Field("order_status", TEXT, 30),
        Field("order_purchase_timestamp", TIME),
        Field("order_approved_at", TIME),
        Field("order_delivered_carrier_date", TIME),
        Field("order_delivered_customer_date", TIME),
        Field("order_estimated_delivery_date", TIME),
        Field("price_cents", "bigint"),
        Field("freight_value_cents", "bigint"),
        Field("product_id", TEXT, 50),
        Field("order_item_id", "smallint"),
        Field("seller_id", TEXT, 50),
    ),
)
CUSTOMERS = Entity(
    "customers",
    key=("customer_id",),
    fields=(
        Field("customer_id", TEXT, 50),
        Field("customer_unique_id", TEXT, 50),
        Field("customer_zip_code_prefix", TEXT, 10),
        Field("customer_city", TEXT, 100),
        Field("customer_state", TEXT, 2),
    ),
)
PRODUCTS = Entity(
    "products",
    key=("product_id",),
    fields=(
        Field("product_id", TEXT, 50),
        Field("product_category_name", TEXT, 100),
        Field("product_name_length", "smallint"),
        Field("product_description_length", "smallint"),
        Field("product_photos_qty", "smallint"),
        Field("product_weight_g", "int"),
        Field("product_length_cm", "smallint"),
        Field("product_height_cm", "smallint"),
        Field("product_width_cm", "smallint"),
    ),
)
PRICES = Entity(
    "prices",
    key=("product_id",),
    fields=(Field("product_id", TEXT), Field("unit_price", "decimal(10,2)")),
)
NESTED_ORDERS = Entity(
    "nested_orders",
    key=("order_id",),
    fields=(
        Field("order_id", TEXT),
        Field("customer_id", TEXT),
        Field("order_date", "date"),
        Field("status", TEXT),
        Field("line_items", "array<struct<product_id:string,quantity:int>>"),
    ),
)

# Entities that are loaded with their declared schema and feed the marts, in load order.
LOADED_ENTITIES = (ORDERS, CUSTOMERS, PRODUCTS)

TABLE_SCHEMAS = {
    **{
        f"raw_{entity.name}": entity.raw_schema
        for entity in (*LOADED_ENTITIES, PRICES, NESTED_ORDERS)
    },
    "landed_lines": "file_path string, line_number bigint, entity string, ingestion_date date, json_text string",
    "bson_blocks": "file_id bigint, block_no bigint, entity string, ingestion_date date, content binary",
    "api_pages": (
        "response_id bigint, entity string, batch_id string, page_no int, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
}
