from pathlib import Path
from types import SimpleNamespace

import pytest

from panelwright import Store, tables
from panelwright.functions.keyed import KeyedBatch
from panelwright.session import get_checkpoint_dir
from tests.compare import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tests.samples import Stopped, make_bar, day, make_df, write_tables

SCORES = tables.QUALITY_SCORES


def _create_scores_df(spark, **scores):
    return make_df(
        spark,
        "asset_id string, dimension string, score double",
        [(k, "total", v) for k, v in scores.items()],
    )


def _stored(store):
    rows = collect_sorted_rows(store.read(SCORES), "asset_id", "score")
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_unwritten_table_is_empty_with_declared_schema(make_store):
    panel = make_store().read(tables.PANEL)
    assert panel.dtypes == list(tables.PANEL.types.items())
    assert panel.isEmpty()


def test_missing_seed_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path / "store"), str(tmp_path / "nowhere"))


def test_nan_and_infinity_are_read_as_null(make_store):
    store = make_store(
        raw_price_daily=[
            make_bar(
                "US:A:equity", "2024-01-02", float("nan"), open=float("-inf"), low=1.0
            )
        ]
    )
    assert_rows_equal(
        store.read(tables.PRICES).select("open", "low", "close"), [(None, 1.0, None)]
    )


def test_write_modes_and_snapshot_isolation(spark, make_store):
    store = make_store()
    store.insert_new(SCORES, _create_scores_df(spark, a=1.0, b=1.0))
    snapshot_df = store.read(SCORES)

    assert store.insert_new(SCORES, _create_scores_df(spark, b=2.0, c=2.0)).counts == {
        "rows": 1
    }
    assert _stored(store) == {"a": 1.0, "b": 1.0, "c": 2.0}
    store.upsert(SCORES, _create_scores_df(spark, a=3.0, d=3.0))
    store.upsert(
        SCORES,
        _create_scores_df(spark, d=4.0),
        keys=_create_scores_df(spark, b=0.0, d=0.0),
    )
    store.append(SCORES, _create_scores_df(spark, b=5.0))
    assert _stored(store) == {"a": 3.0, "b": 5.0, "c": 2.0, "d": 4.0}
    store.replace(SCORES, _create_scores_df(spark, z=6.0))

    assert _stored(Store(spark, store.root.location)) == {"z": 6.0}
    assert collect_sorted_rows(snapshot_df, "asset_id") == [("a",), ("b",)]


def test_failed_write_leaves_table_unchanged(spark, make_store, stop_before_publishing):
    store = make_store()
    store.append(SCORES, _create_scores_df(spark, a=1.0))
    stop_before_publishing(SCORES)
    with pytest.raises(Stopped):
        store.replace(SCORES, _create_scores_df(spark, b=2.0))
    assert _stored(store) == {"a": 1.0}


def _create_bars_df(spark, close, *keys):
    return make_df(
        spark,
        "asset_id string, date date, close double",
        [(asset_id, day(dt), close) for asset_id, dt in keys],
    )


def _list_month_partitions(folder):
    return sorted(
        path.name for path in Path(folder.removeprefix("file:")).glob("month=*")
    )


def test_small_upserts_read_and_rewrite_only_affected_month_partition(
    spark, make_store
):
    store = make_store()
    recent_key = ("US:A:equity", "2024-01-02")
    old_key = ("US:A:equity", "2004-01-02")
    store.replace(
        tables.PRICES,
        _create_bars_df(spark, 1.0, recent_key, old_key, ("LN:B:equity", "2024-01-31")),
    )
    (first_folder,) = store.folders_in_use(tables.PRICES)
    for close in range(2, 5):
        store.upsert(tables.PRICES, _create_bars_df(spark, float(close), recent_key))
    unchanged, *rewritten = store.folders_in_use(tables.PRICES)
    assert (
        unchanged == first_folder
        and list(map(_list_month_partitions, rewritten)) == [["month=2024-01-01"]] * 2
    )
    assert collect_sorted_rows(store.read(tables.PRICES), "close") == [
        (1.0,),
        (1.0,),
        (4.0,),
    ]
    assert "Join" not in get_physical_plan(store.read(tables.PRICES))
    pruned_df = KeyedBatch(
        _create_bars_df(spark, 0.0, old_key), tables.BAR_KEY
    ).in_range(store.read(tables.PRICES, "month"))
    assert collect_sorted_rows(pruned_df, "close") == [(1.0,)]


def test_compaction_sets_bucket_count_for_subsequent_writes(
    spark, make_store, configure
):
    store = make_store()
    asset_ids = [f"US:{n}:equity" for n in range(20)]
    store.replace(
        tables.CLEAN_PRICES,
        _create_bars_df(
            spark, 1.0, *((asset_id, "2024-01-02") for asset_id in asset_ids)
        ),
    )
    configure("spark.sql.shuffle.partitions", "3")
    store.compact(tables.CLEAN_PRICES)
    configure("spark.sql.shuffle.partitions", "5")
    store.append(
        tables.CLEAN_PRICES,
        _create_bars_df(
            spark, 2.0, *((asset_id, "2024-01-03") for asset_id in asset_ids[:2])
        ),
    )
    assert [
        folder.buckets for folder in store.version(tables.CLEAN_PRICES).folders
    ] == [3, 3]
    counts_df = store.read(tables.CLEAN_PRICES).groupBy("asset_id").count()
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_rows_equal(
        counts_df,
        [(asset_id, 2 if asset_id in asset_ids[:2] else 1) for asset_id in asset_ids],
    )
    assert spark.catalog.listTables() == []


def test_auto_compaction_merges_small_writes_and_preserves_extra_columns(
    spark, make_store, monkeypatch
):
    monkeypatch.setattr("panelwright.store.MAX_FOLDERS", 3)
    store = make_store()
    store.append(SCORES, _create_scores_df(spark, **dict.fromkeys("stuvwxyz", 0.0)))
    (large_folder,) = store.folders_in_use(SCORES)
    for asset_id in "abcde":
        store.append(
            SCORES,
            _create_scores_df(spark, **{asset_id: 1.0}).selectExpr(
                "*", "upper(asset_id) AS tag"
            ),
            keep=["tag"],
        )
        assert len(
            store.folders_in_use(SCORES)
        ) <= 3 and large_folder in store.folders_in_use(SCORES)
    assert collect_sorted_rows(
        store.read(SCORES, "tag").filter("score = 1"), "tag"
    ) == list(zip("ABCDE"))
    assert len(_stored(store)) == 13


def test_seed_files_are_not_modified(spark, tmp_path):
    seed = write_tables(
        tmp_path / "seed", raw_split=[{"asset_id": "a", "date": day("2024-01-02")}]
    )
    original_contents = {path: path.read_bytes() for path in Path(seed).iterdir()}
    store = Store(spark, str(tmp_path / "store"), seed)
    store.replace(tables.SPLITS, store.read(tables.SPLITS).limit(0))
    assert store.read(tables.SPLITS).isEmpty()
    assert {
        path: path.read_bytes() for path in Path(seed).iterdir()
    } == original_contents


def _create_mock_session(master, checkpoint_dir=None):
    captured_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=captured_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context,
        conf={"spark.checkpoint.dir": checkpoint_dir},
        chosen=captured_dirs,
    )


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    session = _create_mock_session("yarn", "hdfs:///shared")
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    assert session.chosen == ["hdfs:///shared"]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(_create_mock_session("yarn"))
