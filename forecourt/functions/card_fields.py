"""Parse typed attributes from the text fields of a site A card. Malformed input yields null or '' and never raises."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    instr,
    left,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    trim,
    try_element_at,
    when,
)

from forecourt.functions.lists import map_from_entries_keep_last
from forecourt.functions.text import replace_text

# Flag column -> badge text that sets it.
LABEL_FLAGS = {
    "home_delivery": "Home Delivery",
    "virtual_appointments": "Virtual Appointments",
    "included_warranty": "Included warranty",
}

# Substring of the transmission name -> transmission type, in order of precedence.
TRANSMISSION_MARKERS = {
    "IVT": "IVT",
    "CVT": "CVT",
    "DCT": "DCT",
    "DSG": "DSG",
    "Manual": "Manual",
    "M/T": "Manual",
    "Automatic": "Automatic",
    "A/T": "Automatic",
}

# Column in the typed table -> source key in the vehicle history.
HISTORY_COLUMNS = {
    "one_owner": "1-owner vehicle",
    "accidents_or_damage": "Accidents or damage",
    "clean_title": "Clean title",
    "personal_use_only": "Personal use only",
}


def parse_title(title: Column) -> dict[str, Column]:
    """Parse the model `year` and `vehicle` from a title such as `2019 Make Model Trim`."""
    return {
        "year": left(title, lit(4)).try_cast("int"),
        "vehicle": substr(title, lit(6)),
    }


def parse_label_flags(labels: Column) -> dict[str, Column]:
    """Return a 'Y'/'N' column for each flag in `LABEL_FLAGS`."""
    return {
        flag: when(labels.contains(badge), "Y").otherwise("N")
        for flag, badge in LABEL_FLAGS.items()
    }


def vin(labels: Column) -> Column:
    """Extract the raw seller-entered VIN from the labels, or '' if there is none."""
    return regexp_extract(coalesce(labels, lit("")), r"VIN: ([^|]*)", 1)


def usable_vin(raw_vin: Column) -> Column:
    """Return the uppercased VIN if it is a usable identifier (17 alphanumeric characters), otherwise null."""
    # Avoid `upper`: each executor would spend seconds loading Unicode tables that VINs don't need.
    upper_vin = translate(raw_vin, ascii_lowercase, ascii_uppercase)
    return when(raw_vin.rlike(r"^[A-Z0-9]{17}\z"), raw_vin).when(
        raw_vin.rlike(r"^[A-Za-z0-9]{17}\z"), upper_vin
    )


def description_parts(description: Column) -> Column:
    """Split `year, transmission, engine, fuel (N mpg), mileage | body, drive, colour` on commas."""
    return split(description, ", ")


def transmission_type(transmission: Column) -> Column:
    """Classify a transmission using `TRANSMISSION_MARKERS`, returning '' if no marker matches."""
    matches = [
        when(transmission.contains(marker), type_name)
        for marker, type_name in TRANSMISSION_MARKERS.items()
    ]
    return coalesce(*matches, lit(""))


def engine_vol(engine: Column) -> Column:
    """Parse the engine displacement from a string such as `3.8L V6`, rounded to whole cubic centimetres."""
    # Use null rather than '' for non-matches, because every failed `try_cast` incurs a Java exception.
    litres = regexp_substr(engine, lit(r"\d(?<!\d\d)\d*+\.?+\d*+(?= ?L)"))
    # Scale with an exponent to avoid the floating-point error of multiplying a double.
    return F.round(concat(litres, lit("E3")).try_cast("double"))


def parse_fuel_and_mileage(fuel: Column, mileage: Column) -> dict[str, Column]:
    """Parse `fuel` and `mpg` from `Gasoline (22–29 mpg)`, and the mileage digits from `15 261 mi. | SUV`."""
    return {
        "fuel": substring_index(fuel, " ", 1),
        "mpg": regexp_extract(fuel, r"(?s)^[^(]*+\((.*)\)\z", 1),
        "milage": regexp_extract(replace_text(mileage, " "), r"^[^\d|]*+(\d+)", 1),
        "milage_unit": lit("mi."),
    }


def parse_description_fields(parts: Column) -> dict[str, Column]:
    """Parse the eleven vehicle attributes from the output of `description_parts`. Missing parts yield null."""
    transmission, engine, fuel, mileage_and_body, drive, color = (
        get(parts, index) for index in range(1, 7)
    )
    return {
        "transmission": transmission,
        "transmission_type": transmission_type(transmission),
        "engine": engine,
        "engine_vol": engine_vol(engine),
        **parse_fuel_and_mileage(fuel, mileage_and_body),
        "body": when(
            mileage_and_body.contains(" | "),
            substring_index(
                substr(mileage_and_body, instr(mileage_and_body, " | ") + 3), " | ", 1
            ),
        ),
        "drive": drive,
        "color": color,
    }


def vehicle_history_map(history: Column) -> Column:
    """Parse `key: value | key: value` into a map. Drop keyless fragments and keep the last value of duplicate keys."""

    def parse_entry(fragment: Column) -> Column:
        key = substring_index(fragment, ": ", 1)
        value = substr(fragment, instr(fragment, ": ") + 2)
        return struct(trim(key).alias("key"), trim(value).alias("value"))

    fragments = F.filter(
        split(history, r"\|"), lambda fragment: fragment.contains(": ")
    )
    return map_from_entries_keep_last(transform(fragments, parse_entry))


def vehicle_history_value(history: Column, key: str) -> Column:
    """Look up one `vehicle_history_map` value without building the map, to avoid a codegen fallback."""
    values = regexp_extract_all(
        concat(lit("|"), history), lit(rf"\| *+\Q{key}\E *+: ([^|]*+)"), 1
    )
    return trim(try_element_at(values, lit(-1)))
