"""Test time-versioned URL lists with hand-written cases and against a replay of the entries. All sites are fictional."""

import random
from datetime import datetime

from embergrid.llm import frames
from embergrid.llm.url_lists import classify_captures, build_validity_intervals
from tests.llm.support import make_docs_df
from tests.support.compare import assert_same_rows


def day(day_of_month):
    return day_of_month and datetime(2024, 3, day_of_month)


def make_entries_df(spark, rows):
    schema = "list_name STRING, pattern STRING, action STRING, listed_at TIMESTAMP_NTZ, expires_at TIMESTAMP_NTZ"
    return make_docs_df(
        spark, [(*row[:3], day(row[3]), day(row[4])) for row in rows], schema
    )


def make_captures_df(spark, rows):
    schema = "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ"
    return make_docs_df(
        spark,
        [(page_id, row[0], day(row[1])) for page_id, row in enumerate(rows)],
        schema,
    )


def test_entries_are_merged_into_validity_intervals(spark):
    history = [
        ("block", 1, None),
        ("block", 2, None),
        ("remove", 5, None),
        ("block", 7, 9),
        ("allow", 12, None),
    ]
    history += [("remove", 12, None), ("typo", 20, None), (None, 21, None)]
    entries_df = make_entries_df(
        spark, [("l", "HTTP://A.test./x/", *entry) for entry in history * 2]
    )
    expected = [
        ("block", day(1), day(5)),
        ("block", day(7), day(9)),
        ("allow", day(12), None),
    ]
    assert_same_rows(
        build_validity_intervals(entries_df),
        [("l", "a.test", "x", *interval) for interval in expected],
    )


def test_most_specific_active_entry_takes_precedence(spark):
    entries = [
        ("spam", "a.test", "block", 10, 20),
        ("ok", "a.test/en", "allow", 15, None),
        ("x", None, "block", 1, None),
    ]
    entries += [
        (None, "b.test", "block", None, None),
        ("ok", "b.test", "allow", 1, None),
    ]
    cases = [
        ("http://a.test", 9, False),
        ("http://a.test", 10, True),
        ("http://a.test", 20, False),
    ]
    cases += [
        ("https://me@WWW.A.test.:80/en/1?q", 14, True),
        ("a.test//%65n#top", 15, False),
        ("a.test/end", 15, True),
    ]
    cases += [
        ("http://nota.test", 15, False),
        ("http://c.test/a.test", 15, False),
        ("b.test/100%", 1, True),
    ]
    cases += [
        ("x." * 50_000 + "b.test" + "/y" * 50_000, 1, True),
        (None, 1, False),
        ("", 1, False),
    ]
    cases += [("a.test", None, False), ("b.test", None, True)]
    captures_df = make_captures_df(spark, cases)
    classified_df = classify_captures(
        captures_df.unionAll(captures_df), make_entries_df(spark, entries)
    )
    assert_same_rows(
        classified_df.select("page_id", "blocked"),
        [(page_id, case[2]) for page_id, case in enumerate(cases)],
    )
    assert classified_df.filter("page_id = 4").first()[-4:] == (
        "ok",
        "a.test/en",
        day(15),
        None,
    )


def test_salted_join_matches_entry_replay(spark, monkeypatch):
    monkeypatch.setattr(frames, "MIN_ROWS_PER_SALT", 4)
    rng = random.Random(3)
    hosts = ["w.a.test", "a.test", "b.test"]
    entries = [
        (
            "l",
            host,
            rng.choice(["block", "allow", "remove"]),
            start,
            rng.choice([None, start + 2]),
        )
        for host in hosts
        for start in sorted(rng.sample(range(1, 28), 9))
    ]

    def is_blocked(host, fetch_day):
        for pattern in filter(host.endswith, hosts):
            *_, action, _, end = [
                ("remove", 0, None),
                *(e for e in entries if e[1] == pattern and e[3] <= fetch_day),
            ][-1]
            if action != "remove" and fetch_day < (end or 99):
                return action == "block"
        return False

    captures = [(host, fetch_day) for host in hosts for fetch_day in range(1, 31)]
    classified_df = classify_captures(
        make_captures_df(spark, captures), make_entries_df(spark, entries)
    )
    assert_same_rows(
        classified_df.select("page_id", "blocked"),
        list(enumerate(is_blocked(*capture) for capture in captures)),
    )


def test_precedence_of_overlapping_lists_over_time(spark):
    entries = [("long", "a.test", "allow", 2, 20), ("short", "a.test", "block", 5, 8)]
    entries += [("late", "a.test", "block", 7, 10)]
    classified_df = classify_captures(
        make_captures_df(spark, [("a.test", n) for n in range(1, 22)]),
        make_entries_df(spark, entries),
    )
    expected = (
        [None]
        + ["long"] * 3
        + ["short"] * 3
        + ["late"] * 2
        + ["long"] * 10
        + [None] * 2
    )
    assert_same_rows(classified_df.select("page_id", "list_name"), enumerate(expected))


def test_empty_tables(spark):
    assert (
        not classify_captures(
            make_captures_df(spark, [("a.test", 1)]), make_entries_df(spark, [])
        )
        .first()
        .blocked
    )
    assert (
        classify_captures(
            make_captures_df(spark, []),
            make_entries_df(spark, [("l", "a", "block", 1, None)]),
        ).count()
        == 0
    )
