import pytest

from tests.compare import collect_dicts, collect_sorted_rows
from tests.rows import (
    append_parquet_file,
    block,
    csv_line,
    make_repair,
    make_transaction,
)
from weirflow.cli import main
from weirflow.plans.catalog import QUERIES
from weirflow.schemas import BLOCKS, REPAIR_SCHEMA
from weirflow.sources.tables import Table
from weirflow.streaming.topic_views import TOPIC_VIEWS


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ~ to a temp directory with two small CSV exports."""
    transactions = [
        make_transaction("a"),
        make_transaction("b"),
        make_transaction(None),
    ]
    (tmp_path / "t.csv").write_text("\n".join(map(csv_line, transactions)))
    (tmp_path / "b.csv").write_text(csv_line(block("b1", transaction_count=2)))
    return lambda command: main(command.replace("~", str(tmp_path)).split())


@pytest.fixture
def tx_counts(spark, tmp_path):
    return lambda name: collect_sorted_rows(
        spark.read.parquet(str(tmp_path / name)).select("tx_count")
    )


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES) and all(descriptions.values())


def test_feed_and_jdbc_ingest_populate_both_dashboards(run, tx_counts, tmp_path):
    # These are dummy credentials for the test.
    (tmp_path / "login").write_text("# serving\nuser = loader\npassword = not=real\n")
    database_args = "--database jdbc:derby:~/db;create=true --credentials ~/login"
    run(
        "feed --transactions ~/t.csv --blocks ~/b.csv --broker ~/k --state ~/f --until-caught-up"
    )
    run(f"ingest --broker ~/k {database_args} --state ~/i --until-caught-up")
    run(f"append blocks ~/b.csv {database_args}")
    for dataset in ("transactions", "blocks"):
        run(f"dashboard {dataset} {database_args} --output ~/{dataset}")
        assert tx_counts(dataset) == [(2,)]


def test_bulk_load_populates_history_live_metrics_and_dead_letters(
    spark, run, tx_counts, tmp_path
):
    run("publish transactions ~/t.csv --broker ~/k")
    run("history transactions --broker ~/k --output ~/history")
    run("live cost --broker ~/k --state ~/live --until-caught-up")
    run("read-live cost --broker ~/k --state ~/live --output ~/now")
    run("live dead-letters --broker ~/k --state ~/dead --until-caught-up")
    assert tx_counts("history") == tx_counts("now") == [(2,)]
    assert Table(spark, str(tmp_path / "dead/table")).read().count() == 1


def test_end_to_end_combines_replayed_and_exported_blocks(run, tx_counts, tmp_path):
    append_parquet_file(
        tmp_path / "stored", [block("b0", transaction_count=5)], BLOCKS.schema
    )
    run("replay --blocks ~/stored --broker ~/k")
    run(
        "end-to-end blocks ~/b.csv --broker ~/k --database ~/serving --state ~/s --output ~/chart"
    )
    assert tx_counts("chart") == [(7,)]


@pytest.mark.parametrize("view", TOPIC_VIEWS)
def test_every_live_view_can_be_materialized_and_read(spark, run, tmp_path, view):
    run("publish transactions ~/t.csv --broker ~/k")
    run("publish blocks ~/b.csv --broker ~/k")
    run(f"live {view} --broker ~/k --state ~/live --until-caught-up")
    run(f"read-live {view} --broker ~/k --state ~/live --output ~/now")
    assert spark.read.parquet(str(tmp_path / "now")).count() > 0


def test_maintenance_jobs_bootstrap_from_serving_table(spark, run, tx_counts, tmp_path):
    (tmp_path / "new.csv").write_text(csv_line(make_transaction("c")))
    run("append transactions ~/t.csv --database ~/serving")
    run("publish transactions ~/new.csv --broker ~/k")
    history_args = "--history ~/serving/transactions"

    run(f"archive {history_args} --state ~/archive --output ~/archived")
    run(f"refresh-cost --broker ~/k {history_args} --state ~/cost --output ~/refreshed")
    assert (tx_counts("archived"), tx_counts("refreshed")) == ([(2,)], [(3,)])

    run(f"archive {history_args} --state ~/archive")
    run("replay --transactions ~/archive --broker ~/again")
    assert Table(spark, str(tmp_path / "again")).read().count() == 2

    run(
        f"upsert transactions --broker ~/k {history_args} --state ~/merged --output ~/upserted"
    )
    run(
        f"backfill transactions ~/new.csv {history_args} --state ~/filled --output ~/backfilled"
    )
    for name in ("upserted", "backfilled"):
        assert spark.read.parquet(str(tmp_path / name)).count() == 3


def test_sends_and_repartitions_single_staged_increment(spark, run, tx_counts):
    run("stage transactions ~/t.csv --into ~/staged --rows 1")
    run("send transactions --staged ~/staged --increments 1 1 --broker ~/k")
    run("repartition --broker ~/k --into ~/moved --partitions 2")
    run("history transactions --broker ~/moved/topics --output ~/history")
    assert tx_counts("history") == [(1,)]


def test_repaired_row_is_ingested_and_retained_after_rollback(spark, run, tmp_path):
    run("publish transactions ~/t.csv --broker ~/k")
    run("publish blocks ~/b.csv --broker ~/k")
    run(
        ingest_command := "ingest --broker ~/k --database ~/db --state ~/i --until-caught-up"
    )
    (dead_letter,) = collect_dicts(
        Table(spark, str(tmp_path / "i/transactions/rejects")).read()
    )
    append_parquet_file(
        tmp_path / "fixes",
        [make_repair(1, dead_letter, make_transaction("c"))],
        REPAIR_SCHEMA,
    )
    run("repair --repairs ~/fixes --broker ~/k --state ~/i")
    run(ingest_command)
    run(
        "rollback --transactions ~/db/transactions --blocks ~/db/blocks --state ~/r --output ~/day"
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "day")).select("kept_tx")
    ) == [(3,)]


def test_screen_command_requires_an_export(spark, run, tmp_path):
    with pytest.raises(SystemExit, match="--transactions"):
        run("screen --into ~/out")
    run("screen --transactions ~/t.csv --into ~/out")
    assert Table(spark, str(tmp_path / "out/quarantine")).read().count() == 1


def test_query_command_prints_results(run, sample, capsys):
    run(f"query avg_ether_cost_per_tx --snapshot {sample}")
    assert "avg_fee_eth" in capsys.readouterr().out
