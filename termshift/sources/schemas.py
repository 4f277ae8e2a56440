"""The declared schema of every input table."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from termshift.errors import SchemaError

ID_TYPE = LongType()
INT_TYPE = IntegerType()
TEXT_TYPE = StringType()
TIMESTAMP_TYPE = TimestampNTZType()
MONEY_TYPE = DecimalType(18, 2)
MONEY_SUM_TYPE = DecimalType(28, 2)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Non-key service columns, shared by the services table and its change feed.
SERVICE_STATE_FIELDS = {
    "client_id": ID_TYPE,
    "pricing_id": ID_TYPE,
    "status": TEXT_TYPE,
    "date_added": TIMESTAMP_TYPE,
    "date_renews": TIMESTAMP_TYPE,
    "date_last_renewed": TIMESTAMP_TYPE,
    "date_canceled": TIMESTAMP_TYPE,
}

SCHEMAS = {
    "package_names": schema(package_id=ID_TYPE, lang=TEXT_TYPE, name=TEXT_TYPE),
    "package_pricing": schema(id=ID_TYPE, package_id=ID_TYPE, pricing_id=ID_TYPE),
    "pricings": schema(
        id=ID_TYPE,
        term=INT_TYPE,
        period=TEXT_TYPE,
        price=MONEY_TYPE,
        currency=TEXT_TYPE,
    ),
    "services": schema(id=ID_TYPE, **SERVICE_STATE_FIELDS),
    "service_fields": schema(service_id=ID_TYPE, key=TEXT_TYPE, value=TEXT_TYPE),
    "service_invoices": schema(service_id=ID_TYPE, invoice_id=ID_TYPE, type=TEXT_TYPE),
    "invoices": schema(
        id=ID_TYPE,
        client_id=ID_TYPE,
        status=TEXT_TYPE,
        currency=TEXT_TYPE,
        total=MONEY_TYPE,
        paid=MONEY_TYPE,
        date_billed=TIMESTAMP_TYPE,
        date_due=TIMESTAMP_TYPE,
    ),
    "client_transactions": schema(
        id=ID_TYPE,
        client_id=ID_TYPE,
        amount=MONEY_TYPE,
        currency=TEXT_TYPE,
        type=TEXT_TYPE,
        transaction_type_id=INT_TYPE,
        status=TEXT_TYPE,
        date_added=TIMESTAMP_TYPE,
    ),
    "campaign_requests": schema(
        request_id=ID_TYPE,
        requested_at=TIMESTAMP_TYPE,
        keyword=TEXT_TYPE,
        run_mode=TEXT_TYPE,
        sid_min=TEXT_TYPE,
        sid_max=TEXT_TYPE,
        exclude_ids=TEXT_TYPE,
        fix_unpaid=TEXT_TYPE,
        fix_abnormal=TEXT_TYPE,
        shift_days=TEXT_TYPE,
        confirm=TEXT_TYPE,
    ),
    "before_images": schema(
        run_id=ID_TYPE,
        kind=TEXT_TYPE,
        taken_at=TIMESTAMP_TYPE,
        shift_days=INT_TYPE,
        service_id=ID_TYPE,
        before_date=TIMESTAMP_TYPE,
        date_last_renewed=TIMESTAMP_TYPE,
    ),
    "run_logs": schema(
        run_id=ID_TYPE, line_no=ID_TYPE, logged_at=TIMESTAMP_TYPE, line=TEXT_TYPE
    ),
    "service_changes": schema(
        change_id=ID_TYPE,
        service_id=ID_TYPE,
        op=TEXT_TYPE,
        changed_at=TIMESTAMP_TYPE,
        **SERVICE_STATE_FIELDS,
    ),
}

LEDGER_TABLE = "client_transactions"

# Tables needed to resolve a keyword to the offers of its matching packages.
CATALOG_TABLES = ("package_names", "package_pricing")

# Tables from the billing database itself, excluding those produced by runs and feeds.
BILLING_TABLES = (
    *CATALOG_TABLES,
    "pricings",
    "services",
    "service_fields",
    "service_invoices",
    "invoices",
    LEDGER_TABLE,
)

# Tables that campaigns modify.
MUTABLE_TABLES = ("services", "invoices", LEDGER_TABLE)


def resolve_schema(table_name: str, stored_schema: StructType) -> StructType:
    """Validate a stored schema and return the declared columns followed by any extra ones.

    Extra columns are preserved so that a new version or a backup loses no data.
    """
    declared_schema = SCHEMAS[table_name]
    errors = []
    for field in declared_schema:
        if field.name not in stored_schema.names:
            errors.append(f"column '{field.name}' is missing")
        elif stored_schema[field.name].dataType != field.dataType:
            actual = stored_schema[field.name].dataType
            expected = field.dataType
            errors.append(
                f"column '{field.name}' is {actual.simpleString()}, not {expected.simpleString()}"
            )
    if errors:
        raise SchemaError(f"table '{table_name}': {'; '.join(errors)}")
    return StructType(
        [
            *declared_schema,
            *(
                field
                for field in stored_schema
                if field.name not in declared_schema.names
            ),
        ]
    )
