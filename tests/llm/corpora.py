"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from popstrata.llm.queries import get_reference_sql
from popstrata.sources.extracts import literal_table
from tests.comparison import assert_rows, collect_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "text_hash",
        "row",
        "row_no",
        "kept",
        "is_suspect",
        "one_stays",
        "digest",
        "keep_id",
        "fingerprint",
    ),
    *(
        "component",
        "score",
        "quality",
        "term",
        "terms",
        "position",
        "start",
        "kind",
        "value",
        "size",
        "block",
    ),
    *(
        "n_words",
        "n_tokens",
        "pre_token",
        "verdict",
        "host",
        "path",
        "rule",
        "level",
        "offset",
        "a.b `c`",
    ),
)

_SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
_SYLLABLES = "ba de ki lo mu ná re si to vü".split()
_COMMON_WORDS = "the of and to in is".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words; different seeds give unrelated texts."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        is_common = rng.random() < 0.3
        word = (
            rng.choice(_COMMON_WORDS)
            if is_common
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choice([""] * 10 + [",", "."])
        )
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, empty, blank and very long texts, duplicate rows and duplicate IDs."""
    return [
        (1, generate_prose(1, 80), "web"),
        (1, generate_prose(1, 80), "web"),
        (1, generate_prose(2, 40), "books"),
        (None, generate_prose(1, 80), None),
        (None, generate_prose(3, 30), "web"),
        (None, generate_prose(3, 30), "web"),
        (2, None, "web"),
        (3, "", None),
        (4, " \t\r\n\x0b\x0c", "blank"),
        (-5, "Éa ÉA\xa0b\x00c \U0001f31f\u2028d", "Web"),
        (2**62, "one", "\U0001f31f"),
        (6, generate_prose(4, 90_000), "\uff57eb"),
        (None, None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def corpus(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with `CONFLICTING_COLUMNS`. A row may omit its source."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return with_conflicting_columns(
        literal_table(spark, padded_rows, DOCUMENTS_SCHEMA)
    ).repartition(3)


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables; omitted tables are written empty."""
    for name, schema in _SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=_SCHEMAS[table].names)
    )


def assert_same_documents(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that a filtered `corpus` has the expected rows and that its extra columns are unchanged."""
    assert actual.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS]
    assert_rows(
        actual,
        [
            (*(*row, None)[:3], *["extra"] * len(CONFLICTING_COLUMNS))
            for row in expected
        ],
    )


def assert_matches_definition(query, spark: SparkSession, data_dir: str) -> None:
    """Assert that a query returns the same columns, types and rows as its reference SQL."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for table in _SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(get_reference_sql(query.__name__)).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, collect_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
