"""Small synthetic corpora and shared test helpers."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.llm.corpus import TABLES

# Output and temporary column names used by the operators, plus one name that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "fingerprint",
        "component_id",
        "leader",
        "rank",
        "Score",
        "raw",
        "label",
        "fold",
        "features",
        "probability",
    ),
    *(
        "doc",
        "leaks",
        "rate",
        "copies",
        "topic",
        "n_tokens",
        "statistics",
        "limits",
        "kept",
        "tie",
        "start",
    ),
    *("_row_0", "_LEAKS_0", "_draw_0", "_cell_0", "_group_0", "_profile_0", "odd.name"),
)


def prose(n_words: int, seed: int) -> str:
    """Generate reproducible text from random words of one to four syllables."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ra ti vo be da on el is um ar".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "Two WORDS",
        "a b c",
        "É é\u00a0x\u2003y 😀 İß\x00 \x1c z",
    ),
    *(
        "same line\n\nsame line\nsame line\r\n \n \nother",
        "go " * 40,
        "a b c d e f a b c d e #*$%&|<> it's",
    ),
    prose(60_000, seed=0),
]


def rows_to_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(2)


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text) if text else None,
    }


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return rows_to_df(spark, rows, TABLES["documents"])


def make_edge_case_rows() -> list[dict]:
    """Build documents covering nulls in every column, empty and long texts, a duplicate row and a duplicate ID."""
    duplicate_row = document(100, prose(50, seed=1))
    return [
        *(document(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        *(
            duplicate_row,
            duplicate_row,
            document(101, prose(40, seed=2), None, None),
            document(101, prose(40, seed=3)),
        ),
        *(
            document(None, prose(30, seed=4)),
            document(None, duplicate_row["text"]),
            document(-7, prose(30, seed=5)),
        ),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's output or temporary columns."""
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in df.columns}
    )


def read_sample_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
