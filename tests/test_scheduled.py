"""Runs over all registered targets, their dry run, and the monthly schedule."""

from __future__ import annotations

import datetime as dt

import pytest
from martkit.plans.person import person_load_log, person_scd1_load, person_scd3_load


def latest(rows):
    """One row a key, the greatest by time and hash; all distinct rows without a key."""
    best, unkeyed = {}, set()
    for r in rows:
        if r.data_key is None:
            unkeyed.add(r)
        elif r.data_key not in best or _order(r) > _order(best[r.data_key]):
            best[r.data_key] = r
    return [*best.values(), *unkeyed]


def _order(r):
    return r.load_time, r.data_hash is not None, r.data_hash or ""


def monthly(person, contact, dim):
    """The schedule in plain Python, over rows as dictionaries."""
    persons = [{"key": r.data_key, "hash": r.data_hash, "start": r.valid_from, "end": r.valid_to} for r in dim]
    facts: list[dict] = []
    for month in sorted({r.arrived_at.replace(day=1).date() for r in [*person, *contact]}):
        as_of = (month + dt.timedelta(days=32)).replace(day=1)

        def arrived(rows):
            return latest([r for r in rows if r.arrived_at.replace(day=1).date() == month])

        for r in arrived(person):
            matches = [p for p in persons if r.data_key is not None and p["key"] == r.data_key and p["end"] is None]
            ends = r.load_time.date() - dt.timedelta(days=1)
            insert = not matches
            for p in matches:
                if None in (p["hash"], r.data_hash) or p["hash"] == r.data_hash:
                    continue
                if p["start"] < ends:
                    p["end"], insert = ends, True
                else:
                    p["hash"] = r.data_hash
            if insert:
                persons.append({"key": r.data_key, "hash": r.data_hash, "start": as_of, "end": None})
        current: dict[str, list] = {}
        for p in persons:
            if p["end"] is None:
                current.setdefault(p["key"], []).append(p)
        new = []
        for r in arrived(contact):
            found = current.get(r.person_key, [])
            for p in found:
                matches = [f for f in facts if r.data_key is not None and f["row"].data_key == r.data_key
                           and (len(found) == 1 or f["person"] is p)]
                for f in matches:
                    if None not in (f["row"].data_hash, r.data_hash) and f["row"].data_hash != r.data_hash:
                        f["row"], f["person"] = r, p
                if not matches:
                    new.append({"row": r, "person": p, "created": as_of})
        facts += new
    return [(f["row"].data_key, f["row"].relationship_score, f["row"].data_hash, f["row"].load_time,
             dt.datetime.combine(f["created"], dt.time()), f["created"], f["person"]["key"], f["person"]["start"],
             f["person"]["end"]) for f in facts]


def test_load_log_records_failures_and_goes_on(spark, small_dir):
    def broken(spark, data_dir, log):
        raise ValueError("the whole error text")

    rows = person_load_log(spark, small_dir, (broken, person_scd1_load)).orderBy("event_id").collect()
    assert [(r.load_name, r.target, r.source, r.event_status, r.inserted > 0) for r in rows] == [
        ("broken", "dim_person", "person", "FAILED", False), ("person_scd1_load", "dim_person", "person", "SUCCEDDED", True)]
    assert "the whole error text" in rows[0].event_message and len({r.event_id for r in rows}) == 2
