"""Car features shared by the models. They require no fitting and do not leak the asking price."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    greatest,
    least,
    lit,
    when,
)

from forecourt.functions.card_fields import HISTORY_COLUMNS
from forecourt.functions.lists import distinct_option_items
from forecourt.functions.utc import as_utc, timestamp_literal
from forecourt.operators.cards import with_history_columns

# Prices outside this range are bait prices or typos.
PLAUSIBLE_PRICES = (500, 500_000)

TYPES = ("make", "body", "drive", "fuel", "transmission_type")
CAR_ATTRIBUTES = (
    *TYPES,
    "model",
    "year",
    "miles",
    "engine_vol",
    "vehicle_history",
    "options",
)

# Small enough to solve the regression exactly in a single pass over the data.
HASH_BUCKETS = 512

# Depreciation is piecewise linear in age and mileage between these knots; very old cars appreciate again.
AGE_KNOTS = (0, 5, 10, 15, 25, 40)
MILEAGE_KNOTS = (0, 50_000, 150_000, 400_000)


def time_split(cutoff: datetime) -> Column:
    """Label cards scraped before the cutoff `train` and the rest `test`, so models are evaluated on later data."""
    return when(col("scrap_date") < timestamp_literal(cutoff), "train").otherwise(
        "test"
    )


def is_train() -> Column:
    """Return whether a row belongs to the training split."""
    return col("split") == "train"


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range [low, high]. Null becomes `low`."""
    return least(greatest(value, lit(low)), lit(high))


def piecewise_linear_features(value: Column, knots: Sequence[float]) -> list[Column]:
    """Return one 0-to-1 ramp feature per knot interval, so a linear model can fit a nonlinear relationship."""
    return [
        clamp((value - low) / (high - low), 0.0, 1.0)
        for low, high in zip(knots, knots[1:])
    ]


def tag(name: str, *values: Column | str) -> Column:
    """Encode a categorical feature's name and values as a single token."""
    return concat_ws("\t", lit(name), *values)


def with_features(
    df: DataFrame, numeric_features: Sequence[Column], tags: Column
) -> DataFrame:
    """Add the `features` vector. Hashing the tags keeps its size fixed and handles unseen categories."""
    numeric_columns = {
        f"_number_{index}": feature.cast("double")
        for index, feature in enumerate(numeric_features)
    }
    hashed = HashingTF(
        inputCol="_tags", outputCol="_hashed", numFeatures=HASH_BUCKETS, binary=True
    ).transform(df.drop("features").withColumns({**numeric_columns, "_tags": tags}))
    assembled = VectorAssembler(
        inputCols=[*numeric_columns, "_hashed"], outputCol="features"
    ).transform(hashed)
    # Replace VectorAssembler's large per-slot metadata, which would otherwise bloat every query plan.
    return assembled.drop(*numeric_columns, "_tags", "_hashed").withMetadata(
        "features", {"size": len(numeric_columns) + HASH_BUCKETS}
    )


def with_car_features(cars: DataFrame, as_of: datetime) -> DataFrame:
    """Add `features` built from `CAR_ATTRIBUTES` and drop the large options and vehicle history columns."""
    numeric_features = [
        *piecewise_linear_features(as_utc(as_of).year - col("year"), AGE_KNOTS),
        *piecewise_linear_features(col("miles"), MILEAGE_KNOTS),
        *piecewise_linear_features(col("engine_vol"), (0, 8_000)),
        col("year").isNull(),
    ]
    categories = array(
        tag("model", "make", "model"),
        *(tag(name, name) for name in (*TYPES, *HISTORY_COLUMNS)),
    )
    features_df = with_features(
        with_history_columns(cars),
        numeric_features,
        concat(categories, distinct_option_items(col("options"))),
    )
    return features_df.drop("options", "vehicle_history", *HISTORY_COLUMNS)
