"""A small ledger for the jobs around posting: repeated, accepted, unknown and reset rows."""

from datetime import datetime

from ledgers import basic_policy_tables


def tables():
    t = basic_policy_tables()
    staged = lambda i, number, day, flag, msg=None: dict(
        id=i, policy_number=number, element_id=f"e{i}", created_at=datetime(2026, 11, day, 8), processed_flag=flag, error_msg=msg
    )
    t["staged_policies"] = [
        staged(1, "P-1", 30, 1), staged(2, "P-1", 29, 3), staged(3, "NOPE", 28, 1, "No GRP policy"), staged(4, "DONE", 27, 1), staged(5, "P-1", 28, 1),
    ]
    old = t["collections"][0]
    t["collections"] += [dict(old, collection_id=39, serial=399, policy_number="DONE", status=1, created_at=datetime(2026, 11, 15, 10))]
    accepted = dict(created_at=datetime(2026, 11, 20), processed_flag=1)
    t["accepted_policies"] = [dict(accepted, id=1, policy_number="DONE", collection_id=39), dict(accepted, id=2, policy_number="OLD", collection_id=40)]
    row = lambda name, i, number, element=None, day=20: dict(
        source_file=name, row_no=i, policy_number=number, element_id=element, uploaded_at=datetime(2026, 11, day)
    )
    t["upload_rows"] = [
        row("a.csv", 2, " P-1 ", "new"), row("a.csv", 3, "nan"), row("a.csv", 4, "OLD"),
        row("b.xlsx", 2, "OLD", "x", 21), row("b.xlsx", 3, "P-9", "y", 21), row("b.xlsx", 3, "P-9", "y", 21), row("c.txt", 2, "P-8"),
    ]
    return t
