from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import day, to_money
from trendscore.functions.arithmetic import cents
from trendscore.sources import store as store_module
from trendscore.sources.arrivals import (
    deduplicate_batch,
    split_load_time_range,
    is_loaded_within,
    find_unprocessed_rows,
)
from trendscore.sources.scratch import (
    IterationState,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from trendscore.sources.store import TableStore
from trendscore.sources.tables import MARKET_SUMMARY, SchemaError


def pairs(spark, **values):
    return spark.createDataFrame(list(values.items()), "k string, v int").coalesce(1)


def read_sorted_rows(store, table="t"):
    return sorted(map(tuple, store.read(table).collect()))


def test_catalog_tables_are_cast_to_declared_types(spark):
    rows = [
        ("2015-01-02", 1.5, "unused"),
        ("2015-01-03T10:00:00", float("nan"), "unused"),
    ]
    spark.createDataFrame(
        rows, ["SaleDate", "marketvalue", "note"]
    ).createOrReplaceGlobalTempView(MARKET_SUMMARY.name)
    actual = MARKET_SUMMARY.read(spark, "catalog:global_temp").collect()
    assert actual == [
        (datetime(2015, 1, 2), to_money(1.5)),
        (datetime(2015, 1, 3, 10), None),
    ]
    with pytest.raises(SchemaError, match="stg_market_summary.saledate is string"):
        MARKET_SUMMARY.read(spark, "catalog:global_temp", strict=True)


def test_schema_error_reports_missing_column(spark, tmp_path):
    spark.range(1).toDF("saledate").write.parquet(
        str(tmp_path / "stg_market_summary.parquet")
    )
    with pytest.raises(SchemaError, match="no column marketvalue"):
        MARKET_SUMMARY.read(spark, str(tmp_path))


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_path = create_scratch_folder(spark, "test")
    with scratch_scope():
        scoped_path = create_scratch_folder(spark, "test")
    assert [
        Path(path.removeprefix("file:")).exists()
        for path in (unscoped_path, scoped_path)
    ] == [True, False]


def test_upsert_applies_updates_and_deletes_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UPSERT_LAYERS", 2)
    store = TableStore(spark, str(tmp_path))
    with store.batch("first"):
        store.upsert("t", pairs(spark, a=1, b=2, c=3), ["k"])
    with store.batch("second"):
        store.upsert(
            "t", pairs(spark, a=None, d=4), ["k"], remove=pairs(spark, b=0).select("k")
        )
    assert read_sorted_rows(store) == [("a", None), ("c", 3), ("d", 4)]
    assert store.read("t", matching=pairs(spark, a=0, b=0).select("k")).collect() == [
        ("a", None)
    ]
    with store.batch("third"):
        store.upsert("t", pairs(spark, c=5), ["k"])
    assert read_sorted_rows(TableStore(spark, str(tmp_path))) == [
        ("a", None),
        ("c", 5),
        ("d", 4),
    ]
    assert len(store.layer_paths("t")) == len(store.unused_layers("t")) == 2


def test_interrupted_batch_is_rolled_back(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.batch("first"):
        store.append("t", pairs(spark, a=1))
    with pytest.raises(KeyboardInterrupt), store.batch("second"):
        store.replace("t", pairs(spark, b=2))
        store.append("other", pairs(spark, b=2))
        store.notes["seen"] = "b"
        assert read_sorted_rows(store) == [("b", 2)]
        raise KeyboardInterrupt
    for reader in (store, TableStore(spark, str(tmp_path))):
        assert (
            read_sorted_rows(reader),
            reader.has("other"),
            reader.notes,
            reader.batches,
        ) == ([("a", 1)], False, {}, ["first"])


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    with first_writer.batch("one"):
        first_writer.append("t", pairs(spark, a=1))
    with pytest.raises(FileExistsError), second_writer.batch("other"):
        second_writer.append("t", pairs(spark, b=2))
    assert read_sorted_rows(second_writer) == [("a", 1)]


def test_load_time_ranges_cover_each_row_exactly_once(spark):
    df = spark.createDataFrame(
        [(day(n),) for n in (0, 0, 1, 3, 9)], "loaded timestamp_ntz"
    )
    assert [
        df.filter(is_loaded_within("loaded", time_range)).count()
        for time_range in split_load_time_range(df, 3)
    ] == [4, 0, 1]
    assert split_load_time_range(df.limit(0), 3) == []


def test_unprocessed_rows_are_found_regardless_of_load_time(spark):
    old_rows = [(1, day(0)), (2, day(3)), (2, day(3))]
    new_rows = [(2, day(3)), (3, day(0)), (4, day(3)), (5, day(9))]
    processed_df, source_df = (
        spark.createDataFrame(rows, "id long, loaded timestamp_ntz")
        for rows in (old_rows, old_rows + new_rows)
    )
    assert (
        sorted(
            find_unprocessed_rows(source_df, processed_df, ["id"], "loaded").collect()
        )
        == new_rows
    )
    assert find_unprocessed_rows(source_df, source_df, ["id"], "loaded").collect() == []


def test_dedup_state_and_commit_size_stay_bounded_for_in_order_stream(
    spark, setting, tmp_path
):
    def process_batch(label, *days):
        ids_df = spark.sql(f"SELECT explode(array{days}) AS id")
        batch_df = ids_df.selectExpr(
            "id", "TIMESTAMP_NTZ '2015-01-01' + make_dt_interval(id) AS loaded"
        )
        with store.batch(label):
            store.append(
                "t",
                deduplicate_batch(
                    store, "ledger", batch_df, "id", "loaded", keep_hours=48
                ),
            )

    setting("spark.sql.codegen.wholeStage", "false")
    store = TableStore(spark, str(tmp_path))
    for batch_id in range(1, 51):
        process_batch(f"{batch_id:02d}", batch_id - 1, batch_id)
    process_batch("far behind", 3, 48)
    assert [row[0] for row in read_sorted_rows(store)] == list(range(51))
    assert [row[0] for row in read_sorted_rows(store, "ledger")] == [48, 49, 50]
    assert read_sorted_rows(store, "out_of_order") == [(3, day(3))]
    commit_sizes = [
        commit.stat().st_size for commit in sorted(tmp_path.glob("commits/0*.json"))
    ]
    assert (
        len(store.layer_paths("t")) < 2 * store_module.LAYERS_PER_LEVEL
        and commit_sizes[49] <= commit_sizes[15]
    )


def test_iteration_state_retains_only_latest_checkpoint(spark):
    state = IterationState()
    first_df = state.advance(spark.range(3))
    files = [Path(uri.removeprefix("file:")) for uri in first_df.inputFiles()]
    assert state.advance(first_df.filter("id > 0")).count() == 2 and not any(
        file.exists() for file in files
    )


def test_amounts_preserve_precision_or_raise_with_column_name(spark):
    def read_with_amount(amount):
        spark.sql(
            f"SELECT '2015-01-01' AS saledate, {amount} AS marketvalue"
        ).createOrReplaceGlobalTempView(view_name)
        return MARKET_SUMMARY.read(spark, "catalog:global_temp")

    view_name = MARKET_SUMMARY.name
    assert {
        read_with_amount(amount).first()[1]
        for amount in ("0.004D", "0.004F", "0.004BD", "'0.004'")
    } == {Decimal("0.004")}
    with pytest.raises(Exception, match="marketvalue has an amount too small"):
        read_with_amount("1e-12D").collect()
    with pytest.raises(Exception, match="marketvalue has an amount finer than a cent"):
        read_with_amount("0.004D").select(cents("marketvalue")).collect()
