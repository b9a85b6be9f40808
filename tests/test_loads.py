"""Loads: replays, restarts, order independence and text round trips."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starmetrics.plans.commerce.loads import load_reviews
from starmetrics.plans.indicators.publish import merge_observations, publish_star
from starmetrics.plans.indicators.star import latest_observations
from starmetrics.plans.labour import loads as labour_loads
from starmetrics.plans.labour.flows import labour_flows
from starmetrics.plans.labour.prepare import CLEAN_COLUMNS, clean_movements
from starmetrics.sources.files import read_legacy_csv, write_quoted_csv
from starmetrics.sources.loads import read_current, replace_groups, write_load
from starmetrics.sources.schemas import MOVEMENTS
from starmetrics.sources.tables import read_table
from starmetrics.sources.workspace import shared_dir
from starmetrics.streaming import ingest, live_flows
from tests.builders import movement, movements, obs, review, reviews


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_is_order_and_batch_independent(spark):
    early, late = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    b1 = obs(spark, [("E", "IPCA", "2024-01-01", 0.4, early), ("E", "SELIC", "2024-01-01", 10.0, early)])
    b2 = obs(spark, [("E", "IPCA", "2024-01-01", 0.6, late), ("F", "IPCA", "2024-01-01", None, late)])
    forward, backward = shared_dir(spark, "t_merge_a"), shared_dir(spark, "t_merge_b")
    merge_observations(spark, b1, forward)
    merge_observations(spark, b2, forward)
    merge_observations(spark, b1, forward)
    merge_observations(spark, b2, backward)
    b = merge_observations(spark, b1, backward)
    a = merge_observations(spark, b2, forward)
    assert _same(a, b)
    assert _same(a, latest_observations(b1.unionByName(b2)))
    assert a.filter("code = 'IPCA' AND entity = 'E'").first()["value"] == Decimal("0.6000")


def test_merge_leaves_other_years_in_place(spark):
    early, late = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    target = shared_dir(spark, "t_merge_years")
    merge_observations(spark, obs(spark, [("E", "IPCA", f"{y}-01-01", 0.4, early) for y in (2022, 2023, 2024)]), target)
    got = merge_observations(spark, obs(spark, [("E", "IPCA", "2023-01-01", 0.7, late)]), target)
    assert sorted(float(r["value"]) for r in got.collect()) == [0.4, 0.4, 0.7]
    # Spans of one year only were written again, and none were removed.
    written = sorted(f.split("year=")[1] for f in glob.glob(f"{target}/spans/data/load=*/year=*"))
    assert written == ["2022", "2023", "2023", "2024"]


def test_reload_without_valid_rows_empties_its_delivery(spark):
    target = shared_dir(spark, "t_empty_reload")
    first = [movement(declared_period="202401"), movement(declared_period="202402")]
    labour_loads.load_deliveries(movements(spark, first), target)
    invalid = movements(spark, [movement(declared_period="202401", movement_type=None)])
    assert clean_movements(invalid).count() == 0
    labour_loads.load_deliveries(invalid, target)
    got = labour_loads.read_loaded_deliveries(spark, target)
    assert [r["declared_period"] for r in got.collect()] == ["202402"]
    labour_loads.load_deliveries(movements(spark, first[1:]).limit(0), target, ["202402"])
    assert labour_loads.read_loaded_deliveries(spark, target).count() == 0


def _columns_moved(monkeypatch, write) -> list[set[str]]:
    """The columns that the rebalancing of each table written by ``write()`` carries."""
    plans, parquet = [], DataFrameWriter.parquet

    def recorded(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan())
        return parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    write()
    moved = []
    while plans:
        plan = plans.pop()
        if plan.nodeName() == "RebalancePartitions":
            moved.append({plan.output().apply(i).name() for i in range(plan.output().size())})
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return moved


def _odd_movements(spark):
    """Repeated rows, missing and unusual values."""
    odd = [
        movement(), movement(), movement(period="202413"), movement(period="x"), movement(salary=None), movement(salary="-"),
        movement(education=None), movement(movement_type=9), movement(state=None, city=None), movement(period="202402", declared_period="202403"),
    ]
    return movements(spark, [*odd, movement(period=""), movement(movement_type=None)])


def test_loading_deliveries_moves_no_derived_columns(spark, monkeypatch):
    undated = movements(spark, [{**movement(), "declared_period": None}])
    raw, target = _odd_movements(spark).union(undated), shared_dir(spark, "t_moved_deliveries")
    moved = _columns_moved(monkeypatch, lambda: labour_loads.load_deliveries(raw, target))
    assert moved == [{"declared_period", *CLEAN_COLUMNS} - {"period_date", "movement_kind", "education_group", "salary_band"}]
    assert _same(labour_loads.read_loaded_deliveries(spark, target), clean_movements(raw, keep=("declared_period",)))


def test_storing_clean_movements_moves_no_derived_columns(spark, monkeypatch):
    clean, path = clean_movements(_odd_movements(spark)), shared_dir(spark, "t_moved_clean")
    moved = _columns_moved(monkeypatch, lambda: labour_loads.write_clean_movements(clean, path))
    assert moved == [set(CLEAN_COLUMNS) - {"period_date", "movement_kind", "education_group", "salary_band"}]
    assert _same(spark.read.parquet(path).select(*CLEAN_COLUMNS), clean)


def test_uncommitted_loads_are_not_read(spark):
    target = shared_dir(spark, "t_uncommitted")
    old, new = (spark.createDataFrame([(v, "a"), (v, None)], "x int, g string") for v in (1, 2))
    write_load(old, target, "g")
    assert read_current(spark, target, old, "g").count() == 0
    replace_groups(old, target, "g", ["a", None])
    # A load that stopped halfway: one of its two groups is on disk, without a commit.
    write_load(new.filter("g = 'a'"), target, "g")
    assert _same(read_current(spark, target, old, "g"), old)
    replace_groups(new.filter("g IS NULL"), target, "g", [None])
    got = read_current(spark, target, old, "g")
    assert {(r["x"], r["g"]) for r in got.collect()} == {(1, "a"), (2, None)}


def test_incremental_load_replaces_only_reloaded_deliveries(spark):
    jan = [movement(period="202401", declared_period="202401", state="A") for _ in range(3)]
    feb = [movement(period="202401", declared_period="202402", state="B"), movement(period="202402", declared_period="202402")]
    raw = movements(spark, jan + feb)
    target = shared_dir(spark, "t_deliveries")
    labour_loads.load_deliveries(raw, target, ["202402"])
    labour_loads.load_deliveries(raw, target, ["202401"])
    labour_loads.load_deliveries(raw, target, ["202402"])
    labour_loads.load_deliveries(raw, target)
    got = labour_loads.read_loaded_deliveries(spark, target)
    expected = clean_movements(raw, keep=("declared_period",))
    assert got.count() == 5 and _same(got, expected)
    fixed = movements(spark, [movement(period="202401", declared_period="202401", state="Z")])
    labour_loads.load_deliveries(fixed, target)
    got = labour_loads.read_loaded_deliveries(spark, target)
    assert got.filter("declared_period = '202401'").select("state").distinct().collect()[0][0] == "Z"
    assert got.filter("declared_period = '202402'").count() == 2


def test_stream_ingest_is_exactly_once_across_restarts(spark):
    base = shared_dir(spark, "t_stream")
    landing, sink, ckpt = f"{base}/landing", f"{base}/sink", f"{base}/checkpoint"
    first = movements(spark, [movement(period="202412"), movement(period="202412")])
    late = movements(spark, [movement(period="202201"), movement(period="202412", movement_type=None)])
    first.write.mode("append").parquet(landing)
    ingest.start_ingest(spark, landing, sink, ckpt).awaitTermination()
    ingest.start_ingest(spark, landing, sink, ckpt).awaitTermination()
    late.write.mode("append").parquet(landing)
    ingest.start_ingest(spark, landing, sink, ckpt).awaitTermination()
    got = ingest.read_ingested(spark, sink)
    assert _same(got, clean_movements(first.unionByName(late)))
    assert got.filter("year = 2022").count() == 1


def test_live_net_jobs_follow_every_batch(spark):
    """Stops, restarts, a batch run again and a file for an old month; equal to the batch figures each time."""
    base = shared_dir(spark, "t_live")
    landing, figures, ckpt = f"{base}/landing", f"{base}/figures", f"{base}/checkpoint"
    assert live_flows.read_live_flows(spark, figures).count() == 0
    parts = [
        [movement(period="202412"), movement(period="202412", state=None, movement_type=2), movement(period="202412", movement_type=3)],
        [movement(period="202201", movement_type=2), movement(period="202412"), movement(period="202412"), movement(period="202400")],
        [movement(period="202201", movement_type=2)],
    ]
    for n in range(1, 4):
        movements(spark, parts[n - 1]).coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):
            live_flows.start_live_flows(spark, landing, figures, ckpt, max_files_per_trigger=1).awaitTermination()
        got = live_flows.read_live_flows(spark, figures)
        so_far = movements(spark, [m for part in parts[:n] for m in part])
        assert _same(got, labour_flows(clean_movements(so_far)).select(*got.columns))
    # As after a stop between the result and the checkpoint: the last batch is written again.
    spark.read.parquet(figures).filter("batch = 2").write.mode("append").parquet(figures)
    assert _same(live_flows.read_live_flows(spark, figures), labour_flows(clean_movements(so_far)).select(*got.columns))


def test_live_totals_keep_their_state_in_many_tasks(spark):
    base = shared_dir(spark, "t_live_tasks")
    movements(spark, [movement(), movement(state="B")]).write.parquet(f"{base}/landing")
    query = live_flows.start_live_flows(spark, f"{base}/landing", f"{base}/figures", f"{base}/checkpoint")
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [k for job in tracker.getJobIdsForGroup(str(query.runId)) for k in tracker.getJobInfo(job).stageIds]
    # The memory of one task must not hold the aggregation of every part of the state.
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) in [tracker.getStageInfo(k).numTasks for k in stages]


def test_stream_takes_files_with_an_old_date(spark):
    base = shared_dir(spark, "t_stream_old")
    landing, sink, ckpt = f"{base}/landing", f"{base}/sink", f"{base}/checkpoint"
    movements(spark, [movement()]).write.mode("append").parquet(landing)
    ingest.start_ingest(spark, landing, sink, ckpt).awaitTermination()
    known = set(os.listdir(landing))
    movements(spark, [movement(), movement()]).write.mode("append").parquet(landing)
    for name in set(os.listdir(landing)) - known:
        os.utime(f"{landing}/{name}", (time.time() - 30 * 86400,) * 2)
    ingest.start_ingest(spark, landing, sink, ckpt).awaitTermination()
    assert ingest.read_ingested(spark, sink).count() == 3


def test_legacy_csv_decodes_windows_1252(spark):
    folder = shared_dir(spark, "t_legacy")
    os.makedirs(folder, exist_ok=True)
    header = ";".join(f.name for f in MOVEMENTS.fields)
    row = ["202401", "Sudeste", "SP", "São Paulo", "G", "0000001", "1.412,50", "Médio – €", "1", "30", "44", "202401"]
    with open(f"{folder}/part.csv", "wb") as f:
        f.write((header + "\r\n" + ";".join(row) + "\r\n").encode("cp1252"))
    raw = read_legacy_csv(spark, folder, MOVEMENTS)
    r = clean_movements(raw).first()
    assert r["education"] == "Médio – €" and r["city"] == "São Paulo" and r["education_group"] == "secondary"
    assert float(r["salary"]) == 1412.5


def test_monthly_landing_file_is_read_by_header_name(spark):
    # A made-up 30-column landing file with the needed columns out of order.
    folder = shared_dir(spark, "t_landing")
    os.makedirs(folder, exist_ok=True)
    extra = [f"extra{i}" for i in range(21)]
    headers = ["salário fixo", "uf", *extra[:10], "competência", "movimentação", "região", "município",
               "seção", "subclasse", "grau de instrução", *extra[10:]]
    values = {"salário fixo": "1.412,50", "uf": "SP", "competência": "202401", "movimentação": "2",
              "região": "Sudeste", "município": "São Paulo", "seção": "G", "subclasse": "0471101",
              "grau de instrução": "Médio – Completo €"}
    row = [values.get(h, '"x"') for h in headers]
    assert len(headers) == 30
    with open(f"{folder}/caged.csv", "wb") as f:
        f.write((";".join(headers) + "\r\n" + ";".join(row) + "\r\n").encode("cp1252"))
    raw = labour_loads.read_movements_landing(spark, folder, delivery="202402")
    r = clean_movements(raw, keep=("declared_period",)).first()
    assert (r["state"], r["city"], r["subclass"], r["movement_kind"], r["declared_period"]) == (
        "SP", "São Paulo", "0471101", "separation", "202402")
    assert r["education"] == "Médio – Completo €" and float(r["salary"]) == 1412.5


def test_review_landing_keeps_text_byte_for_byte(spark, odd_dir):
    # Made-up comments with awkward text for the test.
    extra = reviews(spark, [
        review("x1", "o1", 5, comment=' a "q", b\r\n line2\rline3 ', title=""),
        review("x2", "o2", None, comment="", title=None),
        review("x3", "o3", 1, comment="\n", title=" "),
        review("x4", "o4", 2, comment="emoji 😡 ação", title="NULL"),
        review("x5", "o5", 3, comment="\0", title="\0\0"),
    ])
    src = read_table(spark, odd_dir, "shop_reviews").unionByName(extra)
    landing = shared_dir(spark, "t_reviews_landing")
    write_quoted_csv(src, landing)
    got = load_reviews(spark, landing, shared_dir(spark, "t_reviews"))
    assert _same(got, src)


def test_publish_star_is_idempotent(spark, sf001):
    o, c = read_table(spark, sf001, "indicator_obs"), read_table(spark, sf001, "indicator_catalog")
    loc = shared_dir(spark, "t_publish")
    first = {r["object_name"]: r["row_count"] for r in publish_star(spark, o, c, "t_ind", loc).collect()}
    second = {r["object_name"]: r["row_count"] for r in publish_star(spark, o, c, "t_ind", loc).collect()}
    assert first == second and first["calendar"] == 2922
    assert spark.sql("SELECT count(*) FROM t_ind.indicator_view").first()[0] == first["indicator_fact"]


def test_stream_source_handles_file_and_folder_tables(spark, sf001):
    assert ingest.stream_source(spark, sf001) == (sf001, "movements.parquet")
    folder = shared_dir(spark, "t_stream_folder")
    read_table(spark, sf001, "movements").repartition(3).write.parquet(f"{folder}/movements.parquet")
    assert ingest.stream_source(spark, folder) == (f"{folder}/movements.parquet", None)
    got = ingest.movements_stream_ingest_job(spark, folder)
    assert got.count() == clean_movements(read_table(spark, sf001, "movements")).count()


def test_partitioned_write_bounds_files_of_unclustered_input(spark, sf001):
    from starmetrics.plans.labour.prepare import clean_movements_from

    clean = clean_movements_from(spark, sf001).repartition(12)
    path = shared_dir(spark, "t_bounded_files")
    got = labour_loads.write_clean_movements(clean, path)
    assert _same(got, clean_movements_from(spark, sf001))
    folders = glob.glob(f"{path}/year=*/month=*")
    assert folders
    assert max(len(glob.glob(f"{f}/*.parquet")) for f in folders) <= 2


def test_writers_never_replace_existing_data(spark):
    from starmetrics.sources.catalog import publish_table
    from starmetrics.sources.sinks import write_table

    path = shared_dir(spark, "t_no_overwrite")
    first = spark.createDataFrame([(1,)], "x int")
    write_table(first, path)
    with pytest.raises(Exception):
        write_table(spark.createDataFrame([(2,)], "x int"), path)
    assert [r["x"] for r in spark.read.parquet(path).collect()] == [1]

    spark.sql("CREATE SCHEMA IF NOT EXISTS t_keep")
    first.write.saveAsTable("t_keep.managed")
    with pytest.raises(ValueError):
        publish_table(spark, first, "t_keep.managed", shared_dir(spark, "t_keep_loc"))
    assert spark.table("t_keep.managed").count() == 1
