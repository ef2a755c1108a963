"""Small test corpora. All words, languages and pages are synthetic."""

import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
SYLLABLES = {
    "aa": "ka ri to mu ne sa po li".split(),
    "bb": "sch ung ber keit au ie ch en".split(),
    "cc": "ция ов ни ста пр ль ко де".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "12 34 !?",
    "  Leading,  doubled\t\tand trailing \n\n spaces  ",
    "It's we'll I'M they've 'tis",
    "no break em\u0085next\x1cfile line \x00 nul",
    "ΟΔΟΣ İstanbul Straße é ́a 漢字かな 😀👩‍👩‍👧",
    "<|endoftext|> x<|startoftext|>y",
    "a b c a b c\r\na b c a b c\r\n#*$%&|<>",
    "z" * 30_000,
    "echo " * 20_000,
]


def generate_text(random: Random, num_words: int, lang: str = "aa") -> str:
    """Generate random sentences from words of one to four syllables."""
    separators = random.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words)
    words = (
        "".join(random.choices(SYLLABLES[lang], k=random.randint(1, 4)))
        for _ in separators
    )
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def make_edge_case_documents() -> list[tuple]:
    """Build rows with every edge-case text, a very long text, a duplicate, a reused id and null ids."""
    random = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random, 40_000),
        *(generate_text(random, 90) for _ in range(25)),
    ]
    rows = [(9000 + i, text, "aa", f"s{i % 3}") for i, text in enumerate(texts)]
    invalid_id_rows = [
        (9003, "another text", None, None),
        (None, "no id", "aa", None),
        (None,) * 4,
    ]
    return [*rows, rows[-1], *invalid_id_rows]


def make_arrow_table(
    rows: list[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> pa.Table:
    """Build an Arrow table, padding rows shorter than the schema with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: list[tuple], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS[table_name])).coalesce(
        3
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns of an unexpected type under the given names, and one whose name has a dot."""
    return df.select("*", *(lit("extra").alias(name) for name in (*names, "a.b")))


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def get_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
