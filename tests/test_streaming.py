"""Streaming jobs: same results as the batch plans, across batches and restarts."""

from __future__ import annotations

import os
import time

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paysift.plans import loader, salary
from paysift.plans.profiles import loadable_profiles
from paysift.schemas import STAFF_PROFILE
from paysift.sources import fs
from paysift.sources.lines import read_text_lines
from paysift.streaming import batches
from paysift.streaming import loader as stream_loader
from paysift.streaming import salary as stream_salary
from tests.helpers import bag, records

ONCE = {"availableNow": True}


def land(folder, name, text, age_days=0.0):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    stamp = time.time() - age_days * 86400
    os.utime(path, (stamp, stamp))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


# Made-up export files for the test; f2 and f4 hold deliberately malformed lines.
SALARY_FILES = [
    ("f1.csv", "1,1,10,5\n2,2,20,5\n\n"),
    ("f2.csv", "3,3,30,5\nbroken\n\n"),
    ("f3.csv", "1,1,15,5\n+4,004,40,5\n4,4,40,5\n\n"),
    ("f4.csv", "5,5,50,5\n5,5,,5\n\n"),
    ("f5.csv", "6,6,60,5\n\n"),
]


def test_salary_stream_loader_matches_batch_across_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, rejected, ckpt = (os.path.join(scratch, n) for n in ("rows", "rejected", "ckpt"))

    def start():
        return stream_loader.start_salary_loader(
            spark, landing, out, rejected, ckpt, max_files_per_trigger=1, trigger=ONCE
        )

    # First wave, then a stop; the second wave holds a file that lands with an
    # old timestamp (a late delivery) and must still load.
    for name, text in SALARY_FILES[:2]:
        land(landing, name, text, age_days=200)
    run(start())
    for i, (name, text) in enumerate(SALARY_FILES[2:]):
        land(landing, name, text, age_days=100 if i == 0 else 0)
    run(start())
    run(start())  # a restart with nothing new changes nothing

    batch = loader.csv_to_parquet(
        spark, read_text_lines(spark, landing), os.path.join(scratch, "b_rows"), os.path.join(scratch, "b_rej")
    )
    assert bag(stream_loader.loaded_rows(spark, out).collect()) == bag(batch.rows.collect())
    assert bag(stream_loader.loaded_rows(spark, out).collect()) == bag(
        [(1, 1, 10, 5), (2, 2, 20, 5), (1, 1, 15, 5), (4, 4, 40, 5), (4, 4, 40, 5), (6, 6, 60, 5)]
    )
    report = {os.path.basename(r["source_file"]): (r["first_bad_line"], r["reason"])
              for r in stream_loader.rejected_report(spark, rejected).collect()}
    assert report == {"f2.csv": (2, "field_count"), "f4.csv": (2, "empty_field")}


def replay_last_batch(checkpoint):
    """Make the next start run the last batch again, as after a stop before the batch was recorded."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_replayed_batch_is_written_once_and_output_reads_as_a_plain_table(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, rejected, ckpt = (os.path.join(scratch, n) for n in ("rows", "rejected", "ckpt"))
    for i, (name, text) in enumerate(SALARY_FILES):
        land(landing, name, text, age_days=len(SALARY_FILES) - i)
    for _ in range(2):
        run(stream_loader.start_salary_loader(spark, landing, out, rejected, ckpt, max_files_per_trigger=3, trigger=ONCE))
        replay_last_batch(ckpt)
    # A write that stopped halfway is in no reader's way.
    os.makedirs(os.path.join(out, "_attempts", "7-stopped"))
    rows = spark.read.parquet(out)
    assert rows.columns == ["employee_id", "department_id", "salary", "timpestamp", "batch_id"]
    assert sorted(r["salary"] for r in rows.collect()) == [10, 15, 20, 40, 40, 60]
    assert spark.read.parquet(rejected).count() == 2


def test_loads_leave_no_copy_of_their_input(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for name, text in SALARY_FILES:
        land(landing, name, text)
    work = fs.work_dir(spark)
    before = set(fs.list_names(spark, work))
    loader.csv_files_to_parquet(spark, landing, os.path.join(scratch, "b_rows"), os.path.join(scratch, "b_rejected"))
    out, rejected, quarantine = (os.path.join(scratch, n) for n in ("rows", "rejected", "quarantine"))
    run(stream_loader.start_salary_loader(spark, landing, out, rejected, os.path.join(scratch, "c1"), trigger=ONCE))
    run(stream_loader.start_profile_loader(spark, landing, out + "2", quarantine, os.path.join(scratch, "c2"), trigger=ONCE))
    assert stream_loader.quarantined_lines(spark, quarantine).count() == 10
    assert set(fs.list_names(spark, work)) == before


def test_profile_stream_loader_matches_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, quarantine, ckpt = (os.path.join(scratch, n) for n in ("rows", "q", "ckpt"))
    # Made-up profile exports for the test, with deliberately malformed lines.
    files = [
        ("p1.csv", "1,true,3,4,0.5,1.5,Lead\n2,yes,G7,4,0.5,1.5,x\n\n"),
        ("p2.csv", "3,TRUE,,,0x1p-1,NaN, Lead \n,true,1,1,1,1,x\n\n"),
        ("p3.csv", "4,false,1,1,inf,1,x\n5,false,1,1,1.5f,-2,t\n6,true,1,1,1,1,\n\n"),
    ]
    for i, (name, text) in enumerate(files):
        land(landing, name, text, age_days=3 - i)
        run(stream_loader.start_profile_loader(spark, landing, out, quarantine, ckpt,
                                               max_files_per_trigger=1, trigger=ONCE))
    want = loadable_profiles(read_text_lines(spark, landing), STAFF_PROFILE)
    assert bag(stream_loader.loaded_rows(spark, out, STAFF_PROFILE).collect()) == bag(want.collect())
    assert stream_loader.loaded_rows(spark, out, STAFF_PROFILE).count() == 3
    q = {(os.path.basename(r["source_file"]), r["line_no"], r["column"])
         for r in stream_loader.quarantined_lines(spark, quarantine).collect()}
    assert q == {("p1.csv", 2, "grade"), ("p2.csv", 2, "employee_id"), ("p3.csv", 1, "fte"), ("p3.csv", 3, None)}


CHUNKS = [
    [(1, 1, 100), (2, 1, 50), (3, 2, -5)],
    [(1, 1, 300), (4, 3, 200)],
    [(1, 2, 10)],               # employee 1 shows a second department: the maximum falls
    [(3, 2, 0), (5, 4, 250), (5, 4, 250)],
    [(4, 9, 1)],
]


def _land_chunks(spark, scratch, landing, upto, start=0, chunks=CHUNKS):
    for i in range(start, upto):
        staging = os.path.join(scratch, f"chunk{i}")
        records(spark, chunks[i], partitions=1).write.parquet(staging)
        for name in os.listdir(staging):
            if name.endswith(".parquet"):
                os.link(os.path.join(staging, name), os.path.join(landing, f"chunk{i}.parquet"))
                stamp = time.time() - 1000 + i
                os.utime(os.path.join(landing, f"chunk{i}.parquet"), (stamp, stamp))


@pytest.mark.parametrize("compact_every", [50, 2])
def test_stream_max_salary_tracks_each_prefix(spark, scratch, compact_every):
    chunks = CHUNKS + [[(5, 5, 1)]]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "results"), os.path.join(scratch, "ckpt")

    def start():
        stream = stream_salary.salary_record_stream(spark, landing, max_files_per_trigger=1)
        return stream_salary.start_max_salary(spark, stream, out, ckpt, trigger=ONCE, compact_every=compact_every)

    _land_chunks(spark, scratch, landing, 2, chunks=chunks)
    run(start())
    replay_last_batch(ckpt)
    _land_chunks(spark, scratch, landing, len(chunks), start=2, chunks=chunks)
    run(start())
    per_batch = {r["batch_id"]: r["max_salary"] for r in stream_salary.result_history(spark, out).collect()}
    prefixes = []
    for i in range(len(chunks)):
        rows = [r for chunk in chunks[: i + 1] for r in chunk]
        prefixes.append(salary.max_salary(records(spark, rows)).collect()[0]["max_salary"])
    assert [per_batch[b] for b in sorted(per_batch)] == prefixes == [100, 300, 200, 250, 250, 50]
    final = stream_salary.current_max_salary(spark, out).collect()
    assert [tuple(r) for r in final] == [("MaxSalary", 50)]


def test_stream_max_salary_writes_no_row_while_nobody_is_kept(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "results"), os.path.join(scratch, "ckpt")
    chunks = [[(1, 1, 10)], [(1, 2, 20)]]
    _land_chunks(spark, scratch, landing, 2, chunks=chunks)
    stream = stream_salary.salary_record_stream(spark, landing, max_files_per_trigger=1)
    run(stream_salary.start_max_salary(spark, stream, out, ckpt, trigger=ONCE))
    assert [r["max_salary"] for r in stream_salary.result_history(spark, out).orderBy("batch_id").collect()] == [10]
    assert stream_salary.current_max_salary(spark, out).collect() == []


@pytest.mark.parametrize("compact_every", [50, 2])
def test_stream_per_employee_table_matches_batch(spark, scratch, compact_every):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "changes"), os.path.join(scratch, "ckpt")

    def start():
        stream = stream_salary.salary_record_stream(spark, landing, max_files_per_trigger=2)
        return stream_salary.start_max_salary_by_employee(spark, stream, out, ckpt, trigger=ONCE,
                                                          compact_every=compact_every)

    _land_chunks(spark, scratch, landing, 3)
    run(start())
    _land_chunks(spark, scratch, landing, len(CHUNKS), start=3)
    run(start())
    all_rows = [r for chunk in CHUNKS for r in chunk]
    want = salary.max_salary_by_employee(records(spark, all_rows)).collect()
    got = stream_salary.current_max_salary_by_employee(spark, out).collect()
    assert bag(got) == bag(want) == bag([(2, 50), (0, 0), (5, 250)])
    removed = stream_salary.removals(spark, out).collect()
    assert sorted({r["employee_id"] for r in removed}) == [1, 4]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.integers(1, 6), st.integers(1, 3), st.integers(-50, 500)), min_size=1, max_size=24),
    cuts=st.lists(st.integers(1, 23), max_size=3),
)
def test_stream_max_salary_any_batching(spark, rows, cuts):
    """Random rows cut into random batches: after every batch the streamed
    value equals the batch query over the rows seen so far."""
    import tempfile

    scratch = tempfile.mkdtemp(prefix="stream-prop-")
    bounds = sorted({c for c in cuts if c < len(rows)})
    chunks = [rows[a:b] for a, b in zip([0] + bounds, bounds + [len(rows)])]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land_chunks(spark, scratch, landing, len(chunks), chunks=chunks)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    stream = stream_salary.salary_record_stream(spark, landing, max_files_per_trigger=1)
    run(stream_salary.start_max_salary(spark, stream, out, ckpt, trigger=ONCE, compact_every=2))
    history = {r["batch_id"]: r["max_salary"] for r in stream_salary.result_history(spark, out).collect()}
    for i in range(len(chunks)):
        seen = [r for c in chunks[: i + 1] for r in c]
        want = salary.max_salary(records(spark, seen)).collect()
        assert history.get(i) == (want[0]["max_salary"] if want else None)


def test_stream_line_numbers_exact_when_a_file_spans_many_splits(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    values = [f"{i},true,1,1,1,1,title {i}" if i % 97 else f"{i},true,G{i},1,1,1,x" for i in range(1, 4001)]
    land(landing, "big.csv", "\n".join(values) + "\n\n")
    out, quarantine, ckpt = (os.path.join(scratch, n) for n in ("rows", "q", "ckpt"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        run(stream_loader.start_profile_loader(spark, landing, out, quarantine, ckpt, trigger=ONCE))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = sorted((r["line_no"], r["column"]) for r in stream_loader.quarantined_lines(spark, quarantine).collect())
    assert got == [(i, "grade") for i in range(97, 4001, 97)]
    assert stream_loader.loaded_rows(spark, out, STAFF_PROFILE).count() == 4000 - len(got)


def test_batch_output_helpers(spark, scratch):
    out = os.path.join(scratch, "out")
    schema = records(spark, []).schema
    assert batches.read_batches(spark, out, schema).collect() == []
    for batch_id in (0, 1, 2, 10):
        batches.write_batch(spark, records(spark, [(batch_id, 1, 10)]), out, batch_id)
    # Writing batch 1 again (a replay) keeps what is there.
    batches.write_batch(spark, records(spark, [(99, 9, 9)]), out, 1)
    assert batches.batch_ids(spark, out) == [0, 1, 2, 10]

    def seen(**after):
        return sorted((r["employee_id"], r["batch_id"]) for r in batches.read_batches(spark, out, schema, **after).collect())

    assert seen() == [(0, 0), (1, 1), (2, 2), (10, 10)]
    assert seen(after=1) == [(2, 2), (10, 10)]
    assert seen(after=10) == []


def test_state_partitions_are_fixed_at_start(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land_chunks(spark, scratch, landing, 1)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    stream = stream_salary.salary_record_stream(spark, landing)
    run(stream_salary.start_max_salary_by_employee(spark, stream, out, ckpt, trigger=ONCE, state_partitions=3))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert sorted(n for n in os.listdir(os.path.join(ckpt, "state", "0")) if not n.startswith("_")) == ["0", "1", "2"]
    assert bag(stream_salary.current_max_salary_by_employee(spark, out).collect()) == bag(
        salary.max_salary_by_employee(records(spark, CHUNKS[0])).collect()
    )
