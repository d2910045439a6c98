"""Silver layer: validated, normalised and typed sales.

Each feed is first parsed into the eight sale fields with a numeric price and quantity; all feeds then share the
same cleaning logic. Every step is row-wise, so it works on both batch and streaming DataFrames. With `repair_prices`,
prices are also parsed from text with a dollar sign or a decimal comma, and from quoted JSON values.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    schema_of_variant,
    trim,
    when,
)

from tillhouse.functions import money
from tillhouse.functions.evaluation import evaluate_once
from tillhouse.functions.json_values import json_int, json_number, with_json_object
from tillhouse.functions.numbers import parse_number, parse_quantity, repair_price
from tillhouse.functions.text import clean_label, empty_as_null
from tillhouse.functions.times import parse_time
from tillhouse.schemas import SALE_FIELDS, SILVER_COLUMNS, TEXT_FIELDS
from tillhouse.settings import get_field_names

# Schema evolution: fields that producers added to the payload after the sale schema was defined.
EVOLVED_COLUMNS = ("coupon", "shipping_method", "shipping_fee")
_EVOLVED_FIELDS_SCHEMA = "coupon string, shipping struct<method string, fee variant>"
_NUMBER_TYPES = {"price": "double", "quantity": "int"}


def parse_cells(cells: DataFrame, repair_prices: bool = False) -> DataFrame:
    """Parse CSV cells into sale fields. Empty cells and non-numeric prices and quantities become null."""
    return _with_sale_fields(cells, *_cell_fields(repair_prices))


def read_payloads(
    messages: DataFrame, added_members: bool = False, repair_prices: bool = False
) -> DataFrame:
    """Parse each `raw_payload` into sale fields, and add `readable`: whether it is a well-formed JSON object.

    A field of the wrong type becomes null without affecting the others. `added_members` also adds `EVOLVED_COLUMNS`.
    """
    names = get_field_names(messages.sparkSession)
    name_by_field = dict(zip(SALE_FIELDS, names, strict=True))
    schema_fields = [
        f"`{name}` {_NUMBER_TYPES.get(field, 'string')}"
        for field, name in name_by_field.items()
    ]
    if added_members:
        schema_fields.append(_EVOLVED_FIELDS_SCHEMA)
    # Variants preserve the raw value sent in place of a number. They are slow to build and cast, so only payloads
    # with a type mismatch are reparsed as variants.
    variant_fields = [f"`{name_by_field[field]}` variant" for field in _NUMBER_TYPES]
    parsed_df = with_json_object(
        messages, "_sale", "raw_payload", schema_fields, reread=variant_fields
    )
    return _with_sale_fields(
        parsed_df, *_payload_fields(names, added_members, repair_prices)
    ).drop("_sale", "_sale_reread")


def parse_payload_customer_ids(messages: DataFrame) -> DataFrame:
    """Add only `customer_id`, parsed as in `read_payloads`. Other fields are syntax-checked but not converted."""
    name = get_field_names(messages.sparkSession)[SALE_FIELDS.index("customer_id")]
    parsed_df = with_json_object(messages, "_sale", "raw_payload", [f"`{name}` string"])
    return parsed_df.withColumn("customer_id", expr(f"_sale.`{name}`")).drop("_sale")


def is_valid_sale() -> Column:
    """Return a predicate requiring a non-null id and a finite, positive price. The id is checked before trimming."""
    return expr("sale_id IS NOT NULL AND price > 0 AND price < double('infinity')")


def clean_sales(parsed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the valid sales in the silver schema, followed by the `keep` columns. Does not deduplicate."""
    return (
        parsed_df.filter(is_valid_sale())
        .withColumns(_cleaned_columns())
        .select(*SILVER_COLUMNS, *keep)
    )


def clean_cells(
    bronze_cells: DataFrame, keep: Sequence[str] = (), repair_prices: bool = False
) -> DataFrame:
    return clean_sales(parse_cells(bronze_cells, repair_prices), keep)


def clean_messages(
    bronze_messages: DataFrame,
    keep: Sequence[str] = (),
    added_members: bool = False,
    repair_prices: bool = False,
) -> DataFrame:
    evolved_columns = EVOLVED_COLUMNS if added_members else ()
    return clean_sales(
        read_payloads(bronze_messages, added_members, repair_prices),
        [*evolved_columns, *keep],
    )


def _with_sale_fields(
    df: DataFrame, price: Column, other_columns: dict[str, Column]
) -> DataFrame:
    """Add the sale fields, evaluating `price` once because the validity filter and line total use it repeatedly."""
    return df.withColumns(other_columns).withColumn("price", evaluate_once(price))


# Building the expressions below takes hundreds of JVM calls, so each set is cached.


@cache
def _cell_fields(repair_prices: bool) -> tuple[Column, dict[str, Column]]:
    text_columns = {field: empty_as_null(field) for field in TEXT_FIELDS}
    price = parse_number(col("price"))
    if repair_prices:
        price = coalesce(price, repair_price(col("price")))
    return price, text_columns | {"quantity": parse_quantity(col("quantity"))}


@cache
def _payload_fields(
    names: tuple[str, ...], added_members: bool, repair_prices: bool
) -> tuple[Column, dict[str, Column]]:
    columns = {
        field: expr(f"_sale.`{name}`")
        for field, name in zip(SALE_FIELDS, names, strict=True)
    }
    raw_price, raw_quantity = (
        expr(
            f"if(_sale IS NULL, NULL, _sale_reread.`{names[SALE_FIELDS.index(field)]}`)"
        )
        for field in _NUMBER_TYPES
    )
    matches_schema = isnull("_sale_reread")
    # Adding zero normalises -0.0 to 0.0, consistent with variant parsing.
    price = when(matches_schema, columns.pop("price") + 0.0).otherwise(
        json_number(raw_price)
    )
    quantity = when(matches_schema, columns["quantity"]).otherwise(
        json_int(raw_quantity)
    )
    if repair_prices:
        quoted_price = when(
            schema_of_variant(raw_price) == "STRING", raw_price.try_cast("string")
        )
        price = coalesce(price, repair_price(quoted_price))
    other_columns = columns | {"quantity": quantity, "readable": isnotnull("_sale")}
    if added_members:
        evolved_exprs = (
            expr("_sale.coupon"),
            expr("_sale.shipping.method"),
            json_number(expr("_sale.shipping.fee")),
        )
        other_columns |= dict(zip(EVOLVED_COLUMNS, evolved_exprs, strict=True))
    return price, other_columns


@cache
def _cleaned_columns() -> dict[str, Column]:
    return {
        **{name: trim(name) for name in ("sale_id", "customer_id", "product")},
        **{name: clean_label(name) for name in ("category", "channel")},
        "sold_at": parse_time("sold_at"),
        "unit_price": col("price"),
        "line_total": money.line_total(col("price"), col("quantity")),
    }
