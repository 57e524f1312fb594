"""Parse the JSON state that site B embeds in each detail page.

Validation is all-or-nothing: a card whose state is missing any required key produces no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    forall,
    from_json,
    inline,
    json_tuple,
    lit,
    struct,
    substr,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from forecourt.functions.json_values import parse_object
from forecourt.operators.frames import with_column_once
from forecourt.schemas import TEXT, table, texts

# JSON path to the object containing the page's `advert` and its `similarAdverts` list.
ADVERT_STATE_PATH = "props.initialState.advert"

# Parse IDs as strings first so that fractional values are rejected rather than truncated.
IDENTITY_SCHEMA = texts("id", "publicUrl")
LIST_FIELDS = ("photos", "properties")


def _state_schema(**fields: DataType) -> StructType:
    schema = table(**fields)
    for key in reversed(ADVERT_STATE_PATH.split(".")):
        schema = table(**{key: schema})
    return schema


def _parse_valid_states(cards: DataFrame) -> DataFrame:
    advert_schema = table(
        IDENTITY_SCHEMA, **dict.fromkeys(LIST_FIELDS, ArrayType(TEXT))
    )
    state = parse_object(
        col("page_state"),
        _state_schema(advert=advert_schema, similarAdverts=ArrayType(IDENTITY_SCHEMA)),
    )
    advert, similar = (
        col(f"state.{ADVERT_STATE_PATH}.{name}")
        for name in ("advert", "similarAdverts")
    )
    required = {
        "advert_id": advert["id"].try_cast("long"),
        "public_url": advert["publicUrl"],
        **{f"n_{name}": array_size(advert[name]) for name in LIST_FIELDS},
        "similar": similar.try_cast(
            "array<struct<similar_id: long, similar_url: string>>"
        ),
        "properties": advert["properties"],
    }
    states = with_column_once(cards, "state", state)
    return (
        with_column_once(
            states,
            "parts",
            struct(*(value.alias(name) for name, value in required.items())),
        )
        .select("url", "scrap_date", "page_state", "parts.*")
        .dropna(subset=list(required))
        .filter(
            forall(
                "similar",
                lambda link: link["similar_id"].isNotNull()
                & link["similar_url"].isNotNull(),
            )
        )
    )


def extract_page_state(cards: DataFrame) -> DataFrame:
    """Extract the advert, its photos and its properties as three JSON documents, each with the advert's ID and URL."""
    identity_json = to_json(
        struct(col("advert_id").alias("id"), col("public_url").alias("publicUrl"))
    )

    def wrap_with_identity(name: str) -> Column:
        """Build a JSON object containing the named list followed by the advert's ID and URL."""
        return concat(
            lit(f'{{"{name}":'), f"{name}_json", lit(","), substr(identity_json, lit(2))
        )

    states = with_column_once(
        _parse_valid_states(cards),
        "state",
        from_json("page_state", _state_schema(advert=TEXT)),
    )
    adverts = states.withColumn("advert_json", col(f"state.{ADVERT_STATE_PATH}.advert"))
    json_columns = {f"{name}_json": wrap_with_identity(name) for name in LIST_FIELDS}
    extracted_df = adverts.select(
        "*", json_tuple("advert_json", *LIST_FIELDS).alias(*json_columns)
    )
    return extracted_df.withColumns(json_columns).drop(
        "page_state", "state", "similar", "properties"
    )


def advert_properties(cards: DataFrame) -> DataFrame:
    """Return one row per advert property, such as brand or mileage, with the value as a string."""
    properties = transform(
        "properties", lambda entry: from_json(entry, texts("name", "value"))
    )
    return _parse_valid_states(cards).select(
        "advert_id", inline(properties), "scrap_date"
    )


def similar_adverts(cards: DataFrame) -> DataFrame:
    """Return one row per link from an advert to a similar advert listed on its page."""
    return _parse_valid_states(cards).select(
        "advert_id", inline("similar"), "scrap_date"
    )
