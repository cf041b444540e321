"""The intake stream writes only what a batch changes."""

import os
from datetime import datetime

from ledgers import frame
from premia.streaming.intake_stream import STATE, IntakeState, current_staging, job_summaries, start_intake_stream


def deliver(folder, name, numbers, day):
    path = folder / name
    path.write_text("POLICY_NUMBER,ELEMENT_ID\n" + "".join(f"{n},{name}\n" for n in numbers))
    stamp = datetime(2026, 11, day).timestamp()
    os.utime(path, (stamp, stamp))


def test_batches_log_their_changes_and_are_folded(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    old = dict(created_at=datetime(2026, 10, 1), processed_flag=3)
    staged = frame(spark, "staged_policies", [dict(old, id=i, policy_number=f"S-{i}") for i in range(1, 51)])
    accepted = lambda: frame(spark, "accepted_policies", [dict(old, id=1, policy_number="S-9")])
    # The third file is older than the second, so its S-2 changes nothing.
    waves = [("a.csv", ["S-1", "N-1"], 10), ("b.csv", ["S-2", "N-1"], 12), ("c.csv", ["S-2", "S-3", "S-9"], 11), ("d.csv", ["N-2"], 13)]
    for name, numbers, day in waves:
        deliver(folder, name, numbers, day)
        state = IntakeState(spark, str(tmp_path / "state"), staged, compact_after=2)
        start_intake_stream(spark, str(folder), state, accepted, str(tmp_path / "progress")).awaitTermination()
    now = {r["policy_number"]: (r["processed_flag"], r["element_id"]) for r in current_staging(state).collect()}
    untouched = {f"S-{i}": (3, None) for i in range(4, 51)}
    assert now == untouched | {"S-1": (1, "a.csv"), "N-1": (1, "b.csv"), "S-2": (1, "b.csv"), "S-3": (1, "c.csv"), "N-2": (1, "d.csv")}
    assert current_staging(state).count() == len(now) == current_staging(state).select("id").distinct().count()
    assert {r["source_file"]: r["error_rows"] for r in job_summaries(state).collect()} == {"a.csv": 0, "b.csv": 0, "c.csv": 1, "d.csv": 0}
    last = state.latest()
    assert last["base"] and len(last["logs"]) == 2
    sizes = [spark.read.schema(STATE).parquet(f"{log}/staging").count() for log in last["logs"]]
    assert sizes == [2, 1]  # S-3 goes and comes; N-2 comes
