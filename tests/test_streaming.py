"""Streaming jobs end equal to the batch jobs and survive a restart."""

import tempfile
import uuid
from pathlib import Path

from factory import inputs, position
from haltline import schemas
from haltline.operators.extract import stop_provider_extract
from haltline.streaming import jobs as streams


def test_stream_extract_equals_batch_and_restarts(spark):
    root = Path(tempfile.mkdtemp(prefix="haltline-stream-"))
    src = root / "positions"
    rows_a = [position(1), position(2, providers=(1, 2)), position(3, deleted=True)]
    rows_b = [position(1), position(4, country=2)]
    inp = inputs(spark, rows_a + rows_b)
    spark.createDataFrame(rows_a, schemas.POSITIONS).write.parquet(str(src / "a"))
    table = f"stream_extract_{uuid.uuid4().hex[:8]}"
    ckpt = str(root / "checkpoint")

    def run():
        stream = streams.read_positions_stream(spark, str(src / "*"))
        q = streams.start_stop_extract(stream, inp.providers, inp.partner_allowlists, inp.countries,
                                       table, ckpt, path=str(root / "table"))
        q.awaitTermination()

    run()
    first = spark.table(table).count()
    spark.createDataFrame(rows_b, schemas.POSITIONS).write.parquet(str(src / "b"))
    run()
    run()
    want = stop_provider_extract(inp.positions, inp.providers, inp.partner_allowlists, inp.countries)
    got = spark.table(table)
    assert first == 3
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_stream_quarantine_reasons(spark):
    root = Path(tempfile.mkdtemp(prefix="haltline-stream-"))
    rows = [position(1, lat=None), position(2, lat=95.0), position(3, lat=0.0, lon=0.0),
            position(4, country=None, lat=1.0), position(5, lat=1.0), position(6, lat=float("nan"), deleted=True)]
    spark.createDataFrame(rows, schemas.POSITIONS).write.parquet(str(root / "src"))
    table = f"quarantine_{uuid.uuid4().hex[:8]}"
    q = streams.start_position_quarantine(streams.read_positions_stream(spark, str(root / "src")), table,
                                          str(root / "ckpt"), path=str(root / "table"))
    q.awaitTermination()
    got = sorted((r.id, r.reason) for r in spark.table(table).collect())
    assert got == [(1, "no_coordinates"), (2, "out_of_range"), (3, "placeholder"), (4, "no_country")]


def test_stream_counts_restart_without_double_counting(spark):
    from haltline.plans import feed

    root = Path(tempfile.mkdtemp(prefix="haltline-stream-"))
    src = root / "positions"
    rows_a = [position(1, usage=0.5), position(2, usage=0.0), position(3, country=2, booking=0)]
    rows_b = [position(1, usage=0.5), position(4, usage=0.7, providers=(1, 2))]
    inp = inputs(spark, rows_a + rows_b)
    spark.createDataFrame(rows_a, schemas.POSITIONS).write.parquet(str(src / "a"))
    table = f"stream_counts_{uuid.uuid4().hex[:8]}"
    ckpt = str(root / "checkpoint")

    def run():
        stream = streams.read_positions_stream(spark, str(src / "*"))
        q = streams.start_candidate_counts(stream, inp.providers, inp.partner_allowlists, inp.countries,
                                           inp.integration_rules, inp.integration_providers, table, ckpt)
        q.awaitTermination()

    run()
    spark.createDataFrame(rows_b, schemas.POSITIONS).write.parquet(str(src / "b"))
    run()
    run()
    st = feed.stages(inp)
    want_c = {r.integration: r["count"] for r in st.candidates.groupBy("integration").count().collect()}
    want_k = {r.integration: r["count"] for r in st.kept.groupBy("integration").count().collect()}
    got = {r.integration: (r.candidates, r.kept) for r in spark.table(table).collect()}
    assert got == {i: (n, want_k.get(i, 0)) for i, n in want_c.items()}


def test_stream_reads_a_table_of_one_file_or_many(spark, data_dir):
    from haltline import jobs

    base = str(data_dir / "sf0.001")
    folder = tempfile.mkdtemp(prefix="haltline-stream-")
    for table in Path(base).glob("*.parquet"):
        if table.stem in schemas.INPUTS:
            spark.read.parquet(str(table)).repartition(3).write.parquet(f"{folder}/{table.name}")
    want = jobs.stop_provider_extract(spark, base)
    for at in (base, folder):
        got = jobs.streaming_stop_extract(spark, at)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).isEmpty()
