"""Upload cleaning, verdicts and staging on small hand-built uploads."""

from datetime import datetime

from ledgers import frame
from premia.operators import intake as I


def upload(spark, rows):
    return frame(spark, "upload_rows", rows)


def test_normalize_strips_unicode_space_and_flags_blanks(spark):
    t = datetime(2026, 11, 1)
    raw = [
        dict(source_file="a.csv", row_no=2, policy_number="  P-1\t", element_id="  ", uploaded_at=t),
        dict(source_file="a.csv", row_no=3, policy_number="　NaN", element_id="e", uploaded_at=t),
        dict(source_file="a.csv", row_no=4, policy_number=None, element_id=None, uploaded_at=t),
        dict(source_file="a.csv", row_no=5, policy_number="none", element_id=None, uploaded_at=t),
        dict(source_file="a.csv", row_no=5, policy_number="none", element_id=None, uploaded_at=t),
        dict(source_file="a.csv", row_no=6, policy_number="p 1", element_id=None, uploaded_at=t),
    ]
    got = sorted((r["row_no"], r["policy_number"], r["element_id"], r["is_blank"]) for r in I.normalize_upload(upload(spark, raw)).collect())
    assert got == [(2, "P-1", None, False), (3, "NaN", "e", True), (4, None, None, True), (5, "none", None, True), (6, "p 1", None, False)]


def test_stage_last_row_wins_and_ids_continue(spark):
    t1, t2 = datetime(2026, 11, 1), datetime(2026, 11, 2)
    raw = [
        dict(source_file="b.xlsx", row_no=2, policy_number="P-1", element_id="late", uploaded_at=t2),
        dict(source_file="a.csv", row_no=2, policy_number="P-1", element_id="early", uploaded_at=t1),
        dict(source_file="a.csv", row_no=3, policy_number="P-9", element_id="x", uploaded_at=t1),
        dict(source_file="a.csv", row_no=4, policy_number="ACC", element_id="x", uploaded_at=t1),
        dict(source_file="b.xlsx", row_no=3, policy_number="ACC", element_id="dup", uploaded_at=t2),
        dict(source_file="c.txt", row_no=2, policy_number="P-7", element_id="x", uploaded_at=t1),
    ]
    staged = frame(spark, "staged_policies", [
        dict(id=10, policy_number="P-1", created_at=t1, processed_flag=3),
        dict(id=11, policy_number="ACC", created_at=t1, processed_flag=0),
        dict(id=12, policy_number="KEEP", created_at=t1, processed_flag=1),
    ])
    accepted = frame(spark, "accepted_policies", [dict(id=1, policy_number="ACC", created_at=t1, processed_flag=1)])
    rows = upload(spark, raw)
    classified = I.classify_upload(I.normalize_upload(rows), accepted)
    verdicts = I.check_upload_files(rows.select("source_file"))
    assert {r["source_file"]: r["verdict"] for r in verdicts.collect()} == {"a.csv": "OK", "b.xlsx": "OK", "c.txt": "WRONG_EXTENSION"}
    nxt = {r["id"]: (r["policy_number"], r["element_id"], r["processed_flag"], r["error_msg"]) for r in I.next_staging(classified, verdicts, staged).collect()}
    assert nxt == {
        11: ("ACC", "dup", 3, I.DUPLICATE_MESSAGE),
        12: ("KEEP", None, 1, None),
        13: ("P-9", "x", 1, None),
        14: ("P-1", "late", 1, None),
    }
    summary = {r["source_file"]: (r["status"], r["total_rows"], r["success_rows"], r["error_rows"]) for r in I.upload_job_summary(classified, verdicts).collect()}
    assert summary == {"a.csv": ("SUCCESS", 3, 2, 1), "b.xlsx": ("SUCCESS", 2, 1, 1), "c.txt": ("ERROR", 0, 0, 0)}
