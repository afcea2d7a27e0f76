"""Puts, deletes and upserts against brute-force replays written here."""

from __future__ import annotations

import datetime as dt
import random

from coursepulse.operators import keyed
from coursepulse.plans import tables
from coursepulse.schemas import ACCOUNTS, CELLS

EDITS = "edit_id BIGINT, op STRING, row_key STRING, family STRING, qualifier STRING, value STRING, ts BIGINT"
CHANGES = "change_id BIGINT, change_ts TIMESTAMP_NTZ, op STRING, id STRING, name STRING, passwd STRING, set_cols ARRAY<STRING>"


def _cells_fixture(spark):
    stored = [
        ("r1", "info", "name", "old", 10),
        ("r1", "info", "age", "20", 10),
        ("r2", "stats", "visits", "5", 50),
        ("r3", "info", "city", "", 30),
    ]
    edits = [
        (1, "put", "r1", "info", "name", "new", 20),
        (1, "put", "r1", "info", "name", "new", 20),  # redelivered copy
        (2, "put", "r1", "info", "age", "19", 5),  # older than the stored cell
        (3, "put", "r2", "stats", "visits", "4", 50),  # tie with the stored cell
        (4, "put", "r2", "stats", "visits", "6", 50),  # tie, greater value
        (5, "delete", "r3", "info", "city", None, 1),
        (6, "delete", "r9", "info", "name", None, 1),  # absent cell
        (7, "put", "r4", "tmp", "x", "1", 1),  # undeclared family
        (8, "put", "r4", "Info", "x", "1", 1),  # undeclared (case)
        (9, "put", "r5", "info", "", "", 7),  # empty qualifier and value
        (10, "delete", "r1", "info", "name", None, 20),  # same ts as put 1, later id
        (11, "put", "r2", "stats", "tag_1", None, 3),
    ]
    return spark.createDataFrame(stored, CELLS), spark.createDataFrame(edits, EDITS), stored, edits


def _as_set(df):
    return {tuple(r) for r in df.collect()}


def brute_puts(stored, edits, families=None):
    table = {(r, f, q): (v, ts, 0) for r, f, q, v, ts in stored}
    for eid, op, r, f, q, v, ts in sorted(set(edits)):
        if op != "put" or (families is not None and f not in families):
            continue
        cur = table.get((r, f, q))
        cand = (ts, 1, v if v is not None else "")
        if cur is None or cand > (cur[1], cur[2], cur[0] if cur[0] is not None else ""):
            table[(r, f, q)] = (v, ts, 1)
    return {(r, f, q, v, ts) for (r, f, q), (v, ts, _) in table.items()}


def brute_apply(stored, edits, families):
    events = {}
    for r, f, q, v, ts in stored:
        events.setdefault((r, f, q), []).append(((ts, 0, 0), "put", v))
    for eid, op, r, f, q, v, ts in set(edits):
        if f in families:
            events.setdefault((r, f, q), []).append(((ts, 1, eid), op, v))
    out = set()
    for (r, f, q), evs in events.items():
        (ts, _, _), op, v = max(evs, key=lambda e: e[0])
        if op == "put":
            out.add((r, f, q, v, ts))
    return out


def brute_replay(base, changes, with_deletes):
    table = {i: {"name": n, "passwd": p} for i, n, p in base}
    for cid, ts, op, i, n, p, cols in sorted(set((c[0], c[1], c[2], c[3], c[4], c[5], tuple(c[6]) if c[6] else None) for c in changes), key=lambda c: (c[1], c[0])):
        if op == "delete":
            if with_deletes:
                table.pop(i, None)
            continue
        row = table.setdefault(i, {"name": None, "passwd": None})
        for col, val in (("name", n), ("passwd", p)):
            if col in cols:
                row[col] = val
    return {(i, r["name"], r["passwd"]) for i, r in table.items()}


def _random_log(seed):
    rnd = random.Random(seed)
    ids = ["001", "002", "002 ", "003", "004"]
    base = [("001", "ann", "p1"), ("002", None, "p2"), ("002 ", "blank", None)]
    changes = []
    for cid in range(1, 60):
        ts = dt.datetime(2024, 5, 1) + dt.timedelta(minutes=rnd.randrange(20))
        i = rnd.choice(ids)
        if rnd.random() < 0.3:
            changes.append((cid, ts, "delete", i, None, None, None))
        else:
            cols = ["id"] + [c for c in ("name", "passwd") if rnd.random() < 0.6]
            name = rnd.choice(["x", "y", None, "名"]) if "name" in cols else None
            pw = rnd.choice(["s1", "s2", None]) if "passwd" in cols else None
            changes.append((cid, ts, "upsert", i, name, pw, cols))
        if rnd.random() < 0.1:
            changes.append(changes[-1])  # redelivered copy
    return base, changes


def test_replay_matches_sequential_application(spark):
    for seed in range(6):
        base, changes = _random_log(seed)
        table = spark.createDataFrame(base, ACCOUNTS)
        log = spark.createDataFrame(changes, CHANGES)
        assert _as_set(keyed.replay_changes(table, log, with_deletes=True)) == brute_replay(base, changes, True), seed
        assert _as_set(keyed.upsert_rows(table, log)) == brute_replay(base, changes, False), seed


def test_delete_rows(spark):
    base, changes = _random_log(3)
    table = spark.createDataFrame(base, ACCOUNTS)
    log = spark.createDataFrame(changes, CHANGES)
    doomed = {c[3] for c in changes if c[2] == "delete"}
    assert _as_set(keyed.delete_rows(table, log)) == {b for b in base if b[0] not in doomed}


def test_account_changes_in_parts_equal_one_replay(spark, data_root, scratch):
    stored = spark.read.parquet(f"{data_root}/odd/account_changes.parquet")
    # The second part holds late changes of low ids, some of the first part again, and everything newer.
    late = "change_id % 7 = 3 OR change_id % 10 = 0 OR change_id > 300"
    for name, part in (("first", stored.where("change_id % 7 <> 3 AND change_id <= 300")), ("second", stored.where(late)), ("all", stored)):
        part.write.parquet(f"{scratch}/{name}/account_changes.parquet")
        spark.read.parquet(f"{data_root}/odd/user_accounts.parquet").write.parquet(f"{scratch}/{name}/user_accounts.parquet")
    expected = tables.apply_account_changes(spark, f"{scratch}/all", f"{scratch}/once")
    tables.apply_account_changes(spark, f"{scratch}/first", f"{scratch}/parts")
    got = tables.apply_account_changes(spark, f"{scratch}/second", f"{scratch}/parts")
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    # The catalog follows the last run, also when it brought nothing new.
    spark.sql(f"ALTER TABLE accounts.user_accounts SET LOCATION '{scratch}/once/version=0'")
    again = tables.apply_account_changes(spark, f"{scratch}/second", f"{scratch}/parts")
    assert sorted(map(str, spark.table("accounts.user_accounts").collect())) == sorted(map(str, again.collect()))


def test_a_namespace_that_holds_tables_is_kept(spark, scratch):
    from coursepulse.operators import catalog

    namespace = f"kept_{abs(hash(scratch)) % 10**8}"
    for name in ("one", "two"):
        catalog.create_table(spark, namespace, name, "id STRING", f"{scratch}/{name}", f"{scratch}/{namespace}.db")
    assert not catalog.drop_table(spark, namespace, "one")
    assert spark.catalog.tableExists(f"{namespace}.two") and not spark.catalog.tableExists(f"{namespace}.one")
    assert catalog.drop_table(spark, namespace, "two") and not spark.catalog.databaseExists(namespace)
