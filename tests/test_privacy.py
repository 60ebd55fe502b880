"""Removing deleted users from a log, checked against hand-written answers."""

from __future__ import annotations

from tests.helpers import at, log_df
from tidepool.plans.purchases import purge_deleted_users, user_table


def test_only_records_about_deleted_users_go(spark, tmp_path):
    """Made-up users: ann is deleted, bob came back after a deletion, cid
    shared an email with ann, dot is only unreadable."""
    user = lambda name, email: {"username": name, "email": email}
    rows = [
        ("ann", user("ann", "a@x"), "users", 0, 1), ("ann", user("ann", "shared@x"), "users", 0, 2), ("ann", None, "users", 0, 9),
        (None, user("ann", "old@x"), "users", 1, 3),
        ("bob", user("bob", "b@x"), "users", 0, 3), ("bob", None, "users", 0, 4), ("bob", user("bob", "b@x"), "users", 0, 5),
        ("cid", user("cid", "shared@x"), "users", 0, 6), ("dot", "{cut", "users", 0, 7),
        ("ann", "any text", "purchases", 0, 1), (None, {"username": "ann"}, "purchases", 0, 2), ("bob", {"username": "ann"}, "purchases", 0, 3),
        ("/", {"email": "a@x"}, "clickevents", 0, 1), ("/", {"email": "old@x"}, "clickevents", 0, 2), ("/", {"email": "shared@x"}, "clickevents", 0, 3),
        ("/", {"email": "A@x"}, "clickevents", 0, 4), ("/", '["a@x"]', "clickevents", 0, 5), ("/", None, "clickevents", 0, 6),
        (None, {"customer": "a@x"}, "risk-events", 0, 1), (None, {"customer": "b@x"}, "risk-events", 0, 2),
        ("ann", "5", "fuel-level", 0, 1),
    ]
    log = log_df(spark, [(*r, at(r[4])) for r in rows + rows[:4]])
    kept = purge_deleted_users(spark, log, str(tmp_path / "new"))
    gone = {("users", 0, 1), ("users", 0, 2), ("users", 1, 3), ("purchases", 0, 1), ("purchases", 0, 2), ("clickevents", 0, 1), ("clickevents", 0, 2), ("risk-events", 0, 1)}
    assert {(r.topic, r.partition, r.offset) for r in kept.collect()} == {r[2:] for r in rows} - gone
    again = purge_deleted_users(spark, kept, str(tmp_path / "again"))
    assert sorted(again.collect(), key=str) == sorted(kept.collect(), key=str)
    assert sorted(user_table(kept).collect()) == sorted(user_table(log).collect())
