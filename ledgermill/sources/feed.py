"""Parse the JSON lines feed sent by payment gateways."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    isnotnull,
    lit,
    schema_of_variant,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from ledgermill.functions.columns import alias_columns, coalesce_false
from ledgermill.functions.dates import calendar_parts, parse_timestamp
from ledgermill.sources.schemas import PAYMENT_SCHEMA, TRANSACTION_SCHEMA

_MONEY_FIELDS = ("amount_usd", "gas_fee_usd")
_PLAIN_DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Fields are first read as strings or variants, which accept any value, so one malformed field cannot affect the others.
_RAW_PAYLOAD_SCHEMA = StructType(
    [
        StructField(name, VariantType() if name in _MONEY_FIELDS else StringType())
        for name in PAYMENT_SCHEMA.names
    ]
    + [StructField("_seal", LongType())]
)


def parse_feed(lines: DataFrame) -> DataFrame:
    """Add ``is_object`` and the typed payment columns to lines with a JSON ``payload``. No line is dropped.

    ``is_object`` indicates whether the payload is exactly one complete JSON object; if not, the payment columns
    are null. Missing or unparseable fields are null.
    """
    # from_json stops after the first value and would accept trailing text. To force a full parse, wrap the payload
    # in an array that ends with a sentinel object, which the parser only reaches if the payload is well-formed.
    sentinel = xxhash64("payload")
    wrapped_payload = concat(
        lit("["), "payload", lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    # A single-element explode blocks predicate pushdown, which would otherwise repeat the parse in later filters.
    documents = explode(
        array(
            from_json(
                wrapped_payload, ArrayType(_RAW_PAYLOAD_SCHEMA), _STRICT_JSON_OPTIONS
            )
        )
    )
    is_fully_parsed = (size("_documents") == 2) & (
        get("_documents", 1)["_seal"] == sentinel
    )
    parsed_df = lines.withColumn("_documents", documents).withColumn(
        "_members", when(is_fully_parsed, get("_documents", 0))
    )

    fields = {name: col("_members")[name] for name in PAYMENT_SCHEMA.names}
    fields |= {name: _parse_money(fields[name]) for name in _MONEY_FIELDS}
    fields["timestamp"] = parse_timestamp(fields["timestamp"], max_fraction_digits=6)
    return parsed_df.select(
        *lines.columns, isnotnull("_members").alias("is_object"), *alias_columns(fields)
    )


def has_hash() -> Column:
    """Return a predicate for parsed lines with a non-null, non-empty ``transaction_hash``."""
    return coalesce_false(col("transaction_hash") != "")


def parse_feed_transactions(lines: DataFrame) -> DataFrame:
    """Return ``line_id`` and the canonical transaction columns for lines that contain a valid JSON object."""
    valid_df = parse_feed(lines).filter("is_object")
    return valid_df.withColumns(calendar_parts("timestamp")).select(
        "line_id", *TRANSACTION_SCHEMA.names
    )


def _parse_money(field: Column) -> Column:
    """Parse a JSON number or a quoted plain decimal. Other formats, such as ``1,250.00`` or ``$5``, become null."""
    variant_type = schema_of_variant(field)
    is_number = variant_type.isin("BIGINT", "DOUBLE") | variant_type.startswith(
        "DECIMAL"
    )
    is_quoted_decimal = (variant_type == "STRING") & field.cast("string").rlike(
        _PLAIN_DECIMAL_PATTERN
    )
    return when(is_number | is_quoted_decimal, field.try_cast("double"))
