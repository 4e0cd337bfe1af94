"""Tests for streaming jobs across stops, restarts and replayed micro-batches."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from cohortline import cli
from cohortline.operators import linkage
from cohortline.operators.frames import create_local_frame
from cohortline.runtime import cached
from cohortline.sources.layouts import DeliveredFile
from cohortline.streaming.eligibility import EligiblePairs
from cohortline.streaming.ingest import LineIngest
from cohortline.streaming.monitors import Monitor, monthly_quality
from cohortline.streaming.runner import run_available_now
from tests.comparison import assert_rows_equal
from tests.samples import make_module_dfs, make_eligible_woman


def append_to_inbox(df, inbox):
    """Append rows to an inbox directory and return a streaming DataFrame that reads from it."""
    df.write.mode("append").parquet(str(inbox))
    return df.sparkSession.readStream.schema(df.schema).parquet(str(inbox))


class FailBeforeCommitIngest(LineIngest):
    """Ingest that fails after writing a batch but before the batch is committed to the checkpoint."""

    def load_batch(self, lines_df, batch_id):
        super().load_batch(lines_df, batch_id)
        raise ConnectionError


def test_batch_replay_is_idempotent(spark, tmp_path):
    files = [DeliveredFile(1, 2024, "marital", "any", "ID1;V501;CASEID")]
    schema = "line_id long, file_id long, line_text string"
    first_batch = [
        (1, 1, "2024;2;a"),
        (2, 1, "2024;2;a"),
        (3, 1, " "),
        (4, 1, "2024;1;b;surplus"),
        (5, 9, "unlisted"),
    ]
    with pytest.raises(StreamingQueryException):
        run_available_now(
            FailBeforeCommitIngest(files, f"{tmp_path}/out").job(
                append_to_inbox(
                    create_local_frame(spark, first_batch, schema), tmp_path / "in"
                )
            )
        )
    ingest = LineIngest(files, f"{tmp_path}/out")
    run_available_now(
        ingest.job(
            append_to_inbox(
                create_local_frame(spark, [(6, 1, "2023;x")], schema), tmp_path / "in"
            )
        )
    )

    assert_rows_equal(ingest.load_counts(spark), [(2024, "marital", 3, 1, 1, 1)])
    marital_df = spark.read.parquet(f"{tmp_path}/out/marital").select(
        "id1", "caseid", "v501"
    )
    assert_rows_equal(marital_df, [(2024, "a", 2), (2024, "a", 2), (2023, None, None)])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/quarantine").select("line_id"), [(4,)]
    )


def test_cached_batch_is_under_twice_the_raw_text_size(spark, tmp_path, monkeypatch):
    context = spark.sparkContext._jsc.sc()
    cache_sizes = []

    @contextmanager
    def cache_and_record_size(df):
        with cached(df) as cached_df:
            yield cached_df
            context.listenerBus().waitUntilEmpty()
            cache_sizes.append(
                max(
                    context.getRDDStorageInfo(), key=lambda rdd_info: rdd_info.id()
                ).memSize()
            )

    monkeypatch.setattr("cohortline.streaming.ingest.cached", cache_and_record_size)
    files = [
        DeliveredFile(
            1, 2024, "women", "any", "ID1;CASEID;HHID;V003;V012;V106;V025;V190;V040"
        )
    ]
    text_expr = "format_string('2024;%15d  2;%15d;2;%d;3;1;5;%d', id, id, 15 + id % 35, id % 4000)"
    lines_df = spark.range(0, 5000, 1, 2).selectExpr(
        "id line_id", "1L file_id", f"{text_expr} line_text"
    )
    LineIngest(files, str(tmp_path)).load_batch(lines_df, 0)
    assert (
        0
        < cache_sizes[0]
        < 2 * lines_df.selectExpr("sum(length(line_text))").first()[0]
    )


def test_edge_case_lines_are_routed_to_correct_table_unchanged(spark, tmp_path):
    files = [
        DeliveredFile(1, 2024, "marital", "any", "ID1;V501;CASEID"),
        DeliveredFile(2, 2023, "marital", "any", "ID1," + "OTHER," * 30 + "CASEID"),
        DeliveredFile(3, 2024, "undeclared", "any", "ID1,ANSWER"),
        DeliveredFile(4, 2024, "health", "any", "ID1;REMARK;QS900"),
    ]
    # Synthetic data: duplicate, quoted and empty lines, too few or too many fields, and a null file_id.
    marital = [(1, 1, '2024;"2";"a;""b"""')] * 2 + [
        (2, 1, ';;""'),
        (3, 1, None),
        (4, 1, ""),
        (5, 1, "2024;1; c "),
    ]
    wide = [(6, 2, "2023," + "7," * 30 + "d"), (7, 2, "2023,7")]
    rejected = [(8, 1, ' 2024;1;"e"; '), (None, 3, "2024,1,2")]
    others = [(9, 3, "2024,1"), (10, 4, "2024;a note;61,5"), (11, None, "2024;1;f")]
    lines_df = create_local_frame(
        spark,
        marital + wide + rejected + others,
        "line_id long, file_id long, line_text string",
    )
    ingest = LineIngest(files, str(tmp_path))
    ingest.load_batch(lines_df, 0)
    ingest.load_batch(lines_df.limit(0), 1)

    def read_table(table, *columns):
        return spark.read.parquet(f"{tmp_path}/{table}").select(*columns)

    expected_rows = [(2024, 'a;"b"', 2), (None, None, None)] * 2 + [
        (2024, " c ", 1),
        (2023, "d", None),
        (2023, None, None),
    ]
    assert_rows_equal(read_table("marital", "id1", "caseid", "v501"), expected_rows)
    assert_rows_equal(
        read_table("health", "hhid", "qs900", "remark"), [(None, 61.5, "a note")]
    )
    assert_rows_equal(read_table("quarantine", *lines_df.columns), rejected)
    expected_counts = [
        (2024, "marital", 5, 1, 1, 2),
        (2023, "marital", 2, 0, 0, 0),
        (2024, "undeclared", 1, 1, 0, 0),
        (2024, "health", 1, 0, 0, 0),
    ]
    assert_rows_equal(ingest.load_counts(spark), expected_counts)


def test_stream_join_matches_in_either_arrival_order_including_salted_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(linkage, "MIN_SLICE_ROWS", 5)
    first_batch = make_module_dfs(
        spark,
        [],
        histories=[make_eligible_woman(1, v201=float(n)) for n in range(1, 21)],
        women=[make_eligible_woman(2), make_eligible_woman(3)],
    )
    second_batch = make_module_dfs(
        spark,
        [],
        histories=[
            make_eligible_woman(2),
            make_eligible_woman(3, v213=1.0),
            make_eligible_woman(2, 2023),
        ],
        women=[make_eligible_woman(1)],
    )
    EligiblePairs(spark, f"{tmp_path}/out").spread_hot_keys(
        first_batch["histories"], first_batch["women"]
    )
    for batch in (first_batch, second_batch):
        pairs = EligiblePairs(spark, f"{tmp_path}/out")
        run_available_now(
            pairs.job(
                *[
                    append_to_inbox(batch[name], tmp_path / name)
                    for name in ("histories", "women")
                ]
            )
        )
    assert_rows_equal(
        pairs.read().select("caseid", "v201"),
        [(" 2 1", 1.0), *[(" 1 1", float(n)) for n in range(1, 21)]],
    )


def test_late_arriving_row_updates_its_event_month(spark, tmp_path):
    initial_df = make_module_dfs(
        spark,
        [
            make_eligible_woman(1, 2022, qs900=80.0, qs901=200.0),
            make_eligible_woman(2, 2026),
        ],
    )["health"]
    late_df = make_module_dfs(
        spark, [make_eligible_woman(3, 2022, qs900=120.0, qs901=200.0, hhid="s/n")]
    )["health"]
    monitor = Monitor(spark, f"{tmp_path}/out", monthly_quality, initial_df.schema)
    assert monitor.read().count() == 0
    for batch_df in (initial_df, late_df):
        run_available_now(monitor.job(append_to_inbox(batch_df, tmp_path / "in")))
    assert_rows_equal(
        monitor.read(), [("2022-06", 2, 1, 0, 2, 25.0), ("2026-06", 1, 0, 0, 0, None)]
    )


def test_cli_processes_new_files_incrementally(spark, tmp_path):
    inboxes = {name: str(tmp_path / name) for name in ("histories", "women")}
    for woman_id in (1, 2):
        for name, inbox in inboxes.items():
            append_to_inbox(
                make_module_dfs(spark, [make_eligible_woman(woman_id)])[name], inbox
            )
        assert cli.main(["watch-eligible", *inboxes.values(), f"{tmp_path}/out"]) == 0
    assert_rows_equal(
        EligiblePairs(spark, f"{tmp_path}/out").read().select("caseid"),
        [(" 1 1",), (" 2 1",)],
    )
