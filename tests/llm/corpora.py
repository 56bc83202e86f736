"""Small test corpora. All texts, addresses and numbers are synthetic."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.string()}),
}

SYLLABLES = ("ka", "lo", "mi", "né", "ßu", "ta", "ri", "on", "the", "ba", "zu", "ve")


def generate_text(rng: Random, num_words: int) -> str:
    """Generate synthetic text in which short words repeat far more often than long ones."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Build typical rows plus nulls, blanks, exact/near duplicates, duplicate IDs and long texts."""
    rng = Random(1)
    rows = [(doc_id, generate_text(rng, rng.randint(1, 120))) for doc_id in range(60)]
    long_text = generate_text(rng, 900)
    return rows + [
        (100, None),
        (101, ""),
        (102, " \t\n\v\f\r "),
        (103, "One"),
        (104, "one  TWO"),
        (105, "ÄÖ İstanbul 😀 a\u00a0b\u2003c \x00 \x1c <|endoftext|>  it's\n\n x "),
        (106, rows[3][1]),
        (106, rows[3][1]),
        (107, rows[3][1].upper()),
        (7, "another text under the same id"),
        (None, rows[4][1]),
        (None, "a text without any id"),
        (None, None),
        (-5, long_text),
        (108, long_text + " ka"),
        (2**62, "lo " + long_text),
        (109, generate_text(rng, 30_000)),
        (110, "x" * 20_000),
        (111, "again " * 3000),
    ]


def make_dataframe(
    spark, rows, schema: pa.Schema = DOCUMENT_SCHEMA, partitions: int = 3
):
    """Create a DataFrame from `rows` with the given number of partitions."""
    return spark.createDataFrame(_to_arrow_table(rows, schema)).repartition(partitions)


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to `folder` and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _to_arrow_table(rows, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return [word.decode() for word in ascii_lower(text).encode().split()]


def get_physical_plan(df) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
