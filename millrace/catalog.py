"""Built-in index definitions and their recorded source topics."""

from __future__ import annotations

from pyspark.sql import SparkSession

from millrace import storage
from millrace.mapping import Field, IndexSpec, MappingError

# Keyword fields that hold lists. Mapping files cannot express this.
LIST_FIELDS = ("skills", "tags", "genres")

MAPPING_FILE_SUFFIX = "_mapping.json"


def _keyword_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, repeated=name in LIST_FIELDS) for name in names)


def _sortable_text_field(name: str) -> Field:
    return Field(name, "text", sub_fields=(Field("keyword"),))


# Schemas of the seven built-in indices.
_ADDRESS_FIELDS = (
    Field("street", "text"),
    *_keyword_fields("city", "state", "postal_code", "country"),
)

COUNTRIES = IndexSpec(
    "countries",
    id_field="name",
    required=("name", "capital", "population"),
    fields=(
        _sortable_text_field("name"),
        _sortable_text_field("capital"),
        Field("population", "long"),
    ),
)

CUSTOMERS = IndexSpec(
    "customers",
    id_field="customer_id",
    fields=(
        Field("customer_id"),
        _sortable_text_field("first_name"),
        _sortable_text_field("last_name"),
        *_keyword_fields("email", "phone"),
        Field("address", "nested", _ADDRESS_FIELDS),
        Field("registration_date", "date"),
        Field("last_purchase_date", "date"),
        Field("customer_type"),
        Field("loyalty_points", "integer"),
        Field(
            "preferences", "nested", _keyword_fields("category", "preferred_contact")
        ),
        Field(
            "purchase_history",
            "nested",
            (
                Field("order_id"),
                Field("purchase_date", "date"),
                Field("total_amount", "float"),
            ),
        ),
    ),
)

EMPLOYEES = IndexSpec(
    "employees",
    id_field="employee_id",
    fields=(
        Field("employee_id"),
        _sortable_text_field("first_name"),
        _sortable_text_field("last_name"),
        *_keyword_fields("email", "phone"),
        Field("hire_date", "date"),
        *_keyword_fields("department", "position", "manager_id"),
        Field("salary", "float"),
        Field("permissions", "nested", _keyword_fields("resource", "access_level")),
        *_keyword_fields("skills"),
        Field(
            "projects",
            "nested",
            (*_keyword_fields("project_id", "role"), Field("start_date", "date")),
        ),
    ),
)

FLOWERS = IndexSpec(
    "flowers",
    id_field="flowerId",
    fields=(
        Field("flowerId"),
        _sortable_text_field("name"),
        Field("color"),
        Field("price", "float"),
        Field("quantity", "integer"),
        Field("season"),
        Field(
            "supplier",
            "object",
            (Field("id"), Field("name", "text"), Field("location")),
        ),
        Field("lastUpdated", "date"),
    ),
)

INVENTORY = IndexSpec(
    "inventory",
    id_field="product_id",
    fields=(
        Field("product_id"),
        _sortable_text_field("name"),
        Field("description", "text"),
        Field("category"),
        Field("price", "float"),
        Field("quantity", "integer"),
        Field("supplier_id"),
        Field("last_updated", "date"),
        *_keyword_fields("status", "tags"),
        Field("metadata", "object", _keyword_fields("created_by", "last_modified_by")),
    ),
)

ORDERS = IndexSpec(
    "orders",
    id_field="order_id",
    fields=(
        *_keyword_fields("order_id", "customer_id"),
        Field("order_date", "date"),
        Field("status"),
        Field("total_amount", "float"),
        Field("payment_method"),
        Field(
            "items",
            "nested",
            (
                Field("product_id"),
                Field("quantity", "integer"),
                Field("unit_price", "float"),
                Field("subtotal", "float"),
            ),
        ),
        Field("shipping_address", "nested", _ADDRESS_FIELDS),
        *_keyword_fields("shipping_method", "tracking_number"),
        Field(
            "metadata",
            "object",
            (
                Field("created_by"),
                Field("last_modified", "date"),
                Field("notes", "text"),
            ),
        ),
    ),
)

SINGERS = IndexSpec(
    "singers",
    id_field="singerId",
    fields=(
        Field("singerId"),
        _sortable_text_field("name"),
        _sortable_text_field("stageName"),
        Field("birthDate", "date"),
        *_keyword_fields("nationality", "genres"),
        Field(
            "activeYears",
            "object",
            (Field("start", "integer"), Field("end", "integer")),
        ),
        Field(
            "albums",
            "nested",
            (
                _sortable_text_field("name"),
                Field("releaseDate", "date"),
                Field(
                    "songs",
                    "nested",
                    (_sortable_text_field("title"), Field("duration", "integer")),
                ),
            ),
        ),
        Field(
            "awards",
            "nested",
            (Field("name"), Field("year", "integer"), Field("category")),
        ),
        Field("monthlyListeners", "long"),
        Field(
            "socialMedia", "object", _keyword_fields("instagram", "twitter", "youtube")
        ),
        Field("lastUpdated", "date"),
    ),
)

INDICES = (COUNTRIES, CUSTOMERS, EMPLOYEES, FLOWERS, INVENTORY, ORDERS, SINGERS)

MESSAGE_TABLES = {
    "countries": "country_messages",
    "customers": "customer_messages",
    "employees": "employee_messages",
    "flowers": "flower_messages",
    "inventory": "inventory_messages",
    "orders": "order_messages",
    "singers": "singer_messages",
}


def find_mapping(
    spark: SparkSession, name: str, mapping_dir: str | None = None
) -> IndexSpec:
    """Return the built-in mapping ``name``, or load ``<name>_mapping.json`` from ``mapping_dir`` if given.

    A file named after a built-in index inherits its id field and required fields.
    """
    builtin_spec = next((spec for spec in INDICES if spec.name == name.lower()), None)
    if mapping_dir is None:
        if builtin_spec is None:
            raise MappingError(
                f"no built-in mapping is called {name!r}; choose from {', '.join(MESSAGE_TABLES)}"
            )
        return builtin_spec

    path = f"{mapping_dir}/{name}{MAPPING_FILE_SUFFIX}"
    if not storage.exists(spark, path):
        raise MappingError(f"there is no mapping file {path}")
    id_field, required = (
        (builtin_spec.id_field, builtin_spec.required) if builtin_spec else (None, ())
    )
    return IndexSpec.from_mapping(
        name, storage.read_text(spark, path), id_field, required, LIST_FIELDS
    )
