"""End-to-end CLI tests, using synthetic sales feeds with custom field names."""

from uuid import uuid4

import pytest

from tests.support import (
    make_amendment,
    amendments,
    at,
    cell,
    make_envelopes_df,
    make_df,
    make_message,
    make_sale_record,
    sales,
    collect_tuples,
    values,
)
from tillhouse import cli
from tillhouse.settings import FIELD_NAMES_KEY
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob

CUSTOM_COLUMN_NAMES = ("no", "time", "buyer", "item", "aisle", "cost", "pieces", "via")


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_warehouse_lifecycle_end_to_end(spark, topic, tmp_path, configure, capsys):
    configure(FIELD_NAMES_KEY, ",".join(CUSTOM_COLUMN_NAMES))
    export_path, amendments_path, erasure_requests_path = (
        str(tmp_path / name) for name in ("export.csv", "amendments", "requests")
    )
    lines = [
        CUSTOM_COLUMN_NAMES,
        cell("a").values(),
        cell("b", customer_id="GONE").values(),
        cell(price="0").values(),
    ]
    (tmp_path / "export.csv").write_text("\n".join(map(",".join, lines)))
    topic.deliver(
        make_envelopes_df(
            spark,
            [
                make_message(
                    0,
                    dict(
                        zip(
                            CUSTOM_COLUMN_NAMES,
                            make_sale_record("c").values(),
                            strict=True,
                        )
                    ),
                )
            ],
        )
    )
    amendments(spark, [make_amendment(1, at(), "DELETE", sale_id="a")]).write.parquet(
        amendments_path
    )
    make_df(spark, [("GONE",)], "customer_id string").write.parquet(
        erasure_requests_path
    )
    namespace = f"shop_{uuid4().hex}"

    def run_cli(command, *arguments):
        output_path = tmp_path / uuid4().hex
        options = [
            "--namespace",
            namespace,
            "--keep-history",
            "--output",
            str(output_path),
        ]
        assert (
            cli.main([command, str(tmp_path / "my warehouse"), *arguments, *options])
            == 0
        )
        return (
            spark.read.parquet(str(output_path))
            if output_path.exists()
            else capsys.readouterr().out
        )

    feed_args = ["--export", export_path, "--topic", topic.folder]
    assert "nothing was written" in run_cli("refresh", *feed_args, "--dry-run")
    assert set(values(run_cli("tables"), "present")) == {False}
    assert (
        dict(collect_tuples(run_cli("refresh", *feed_args), "table_name", "revenue"))[
            "gold_daily_summary"
        ]
        == 60
    )
    run_cli("reparse")
    assert "coupon" in spark.table(f"{namespace}.silver_stream").columns
    assert collect_tuples(run_cli("quarantine")) == [
        ("BATCH_CSV", "price_not_positive", 1)
    ]

    assert collect_tuples(run_cli("merge", "--amendments", amendments_path)) == [
        ("deleted", 1)
    ]
    assert collect_tuples(
        run_cli("sql", f"SELECT revenue FROM {namespace}.gold_channel_performance")
    ) == [(40,)]
    (first_snapshot, _), (merged_snapshot, _) = versions = collect_tuples(
        run_cli("history", "silver_unified"), "snapshot_id", "row_count"
    )
    assert [row_count for _, row_count in versions] == [3, 2]
    assert (
        run_cli("show", "silver_unified", "--snapshot", str(first_snapshot)).count()
        == 3
    )
    assert collect_tuples(
        run_cli("diff", str(first_snapshot), str(merged_snapshot)), "sale_id", "outcome"
    ) == [("a", "deleted")]

    run_cli("stream", "unified", "--topic", topic.folder)
    assert sorted(values(run_cli("show", "silver_unified"), "sale_id")) == ["b", "c"]
    assert "bronze_batch/version-000001" in run_cli("erase", erasure_requests_path)
    first_version_sql = f"SELECT sale_id FROM {namespace}_silver_unified_versions WHERE snapshot_id = {first_snapshot}"
    for snapshot_df in (
        run_cli("sql", first_version_sql),
        run_cli("show", "silver_unified", "--snapshot", str(first_snapshot)),
    ):
        assert sorted(values(snapshot_df, "sale_id")) == ["a", "c"]
    for table in ("bronze_stream", "silver_unified", "silver_batch"):
        run_cli("compact", "--table", table)
    assert collect_tuples(run_cli("report", "by-id"), "place", "sale_id") == [(1, "c")]
    run_cli("backfill", "2025-03-01", "2025-03-31")
    assert values(run_cli("report", "trend"), "revenue") == [20]

    run_cli("publish", "--topic", topic.folder)
    run_cli("stream", "bronze", "--topic", topic.folder)
    assert sorted(values(run_cli("report", "payloads"), "sale_id")) == ["a", "c"]
    run_cli("discard")
    assert not dict(collect_tuples(run_cli("tables"), "table_name", "present"))[
        "bronze_stream"
    ]


def test_error_prints_message_and_returns_nonzero_exit_code(tmp_path, capsys):
    assert (
        cli.main(
            [
                "refresh",
                str(tmp_path),
                "--stage",
                "second",
                "--namespace",
                f"shop_{uuid4().hex}",
            ]
        )
        == 1
    )
    assert capsys.readouterr().err.endswith("silver_batch does not exist\n")


def test_jobs_are_listed_and_run_by_name(data_dir, capsys):
    assert cli.main(["jobs"]) == 0
    assert "offset_gaps: List the ranges" in capsys.readouterr().out
    assert cli.main(["job", "offset_gaps", data_dir, "--rows", "2"]) == 0
    assert "gap_start" in capsys.readouterr().out


def test_every_stream_can_be_started_by_name(spark, topic, tmp_path, monkeypatch):
    checkpoint_dirs = []
    monkeypatch.setattr(
        StreamJob, "drain", lambda job: checkpoint_dirs.append(job.progress_folder)
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), f"shop_{uuid4().hex}")
    for table in ("silver_batch", "silver_unified"):
        warehouse.replace(table, sales(spark, []))
    input_args = [
        f"--{option}={topic.folder}" for option in ("topic", "drops", "amendments")
    ]
    stream_names = "bronze silver dedup bounded-dedup windows sessions all-layers conflicts amendments drops".split()
    for name in stream_names:
        assert (
            cli.main(
                [
                    "stream",
                    warehouse.root,
                    name,
                    "--namespace",
                    warehouse.namespace.name,
                    *input_args,
                ]
            )
            == 0
        )
    assert len(set(checkpoint_dirs)) == len(stream_names)
