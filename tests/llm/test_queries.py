"""Tests for the corpus queries: parity with reference SQL, empty input and the full pipeline."""

from pathlib import Path
from random import Random

import duckdb
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    SCHEMAS,
    make_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    write_tables,
)
from weirflow.llm import queries, statements
from weirflow.scratch import materialize


@pytest.mark.parametrize("corpus", ["sample", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.warc_revisits, statements.PAGE_REVISITS_SQL),
        (queries.quality_rules, statements.BASE_MEASURES_SQL),
        (queries.suffix_tree_scores, statements.UNIGRAM_SCORES_SQL),
    ],
    ids=["revisits", "base measures", "unigram scores"],
)
def test_query_columns_match_reference_sql(spark, request, corpus, query, statement):
    corpus_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{Path(corpus_dir, table)}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, corpus_dir).toArrow().select(expected.column_names)
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.language_id,
        queries.nearest_neighbours,
        queries.licence_scan,
        queries.temperature_mixing,
        queries.near_duplicate_classes,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_pipeline_stage_outputs_expected_documents(spark, tmp_path):
    rng = Random(21)
    languages = rng.choices(["aa", "bb", "cc"], k=240)
    clean_rows = [
        (n, generate_text(rng, 400, lang), lang, "small" if n % 8 == 0 else "large")
        for n, lang in enumerate(languages)
    ]
    low_quality_rows = [
        (1000 + n, generate_text(rng, 200).replace(" ", " | "), "aa", "large")
        for n in range(20)
    ]
    unknown_lang_row = (
        2000,
        " ".join(chr(0x4E00 + n) * 9 for n in range(80)),
        None,
        None,
    )
    duplicate_rows = [
        (3000, *clean_rows[0][1:]),
        (3001, clean_rows[1][1] + " tomu", *clean_rows[1][2:]),
        clean_rows[2],
    ]
    rows = [
        *clean_rows,
        *low_quality_rows,
        unknown_lang_row,
        *duplicate_rows,
        *make_edge_case_documents()[:5],
        (None,) * 4,
    ]
    corpus_dir = write_tables(tmp_path, labels=[(n, 1, 0) for n in range(120)])

    docs = add_conflicting_columns(
        make_df(spark, rows), "kept", "row", "score", "epoch", "ids"
    )
    input_columns, ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, corpus_dir), name)
        ids_by_stage.append(
            sorted(doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id")))
        )

    quality_filtered, language_filtered, deduplicated, mixed, encoded = ids_by_stage
    assert quality_filtered == sorted([*range(240), 2, 2000, 3000, 3001])
    assert language_filtered == sorted([*range(240), 2, 3000, 3001])
    assert deduplicated == list(range(240))
    assert (
        len(mixed) == pytest.approx(240, abs=2)
        and sum(n % 8 == 0 for n in mixed) > 2 * 30
    )
    assert encoded == mixed
