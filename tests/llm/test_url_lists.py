"""Tests for point-in-time URL filtering against a changelog replay. All hosts are fake."""

import random
import re
from datetime import datetime, timedelta

from tallyloom.llm import url_lists
from tallyloom.sources.literals import create_small_table
from tests.llm.corpus import get_physical_plan, with_conflicting_columns
from tests.support import as_on_a_cluster, rows

CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"
CHANGES_SCHEMA = """
    list_name string, pattern string, action string, listed_at timestamp_ntz,
    expires_at timestamp_ntz"""


def day_to_timestamp(day_offset):
    return (
        None
        if day_offset is None
        else datetime(2024, 3, 1) + timedelta(days=day_offset)
    )


def create_changes_df(spark, changes):
    records = [
        (*change[:3], day_to_timestamp(change[3]), day_to_timestamp(change[4]))
        for change in changes
    ]
    return with_conflicting_columns(
        create_small_table(spark, records, CHANGES_SCHEMA), ["entry", "position", "url"]
    )


def get_block_decisions(spark, fetches, changes):
    captures = [
        (page_id, url, day_to_timestamp(day))
        for page_id, (url, day) in enumerate(fetches)
    ]
    captures_df = with_conflicting_columns(
        create_small_table(spark, captures, CAPTURES_SCHEMA),
        ["entry", "row", "verdict"],
    )
    decisions_df = url_lists.filter_captures(
        captures_df, create_changes_df(spark, changes)
    )
    assert decisions_df.columns == [
        *captures_df.drop("entry").columns,
        *url_lists.VERDICT_COLUMNS,
    ]
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", get_physical_plan(decisions_df)
    )
    return [row[1:] for row in rows(decisions_df.select("page_id", "blocked", "entry"))]


def replay_changes(url, as_of, changes):
    def change_sort_key(change):
        return change[3], -url_lists.ACTIONS.index(change[2]), change[4] or 1_000

    state = {}
    for list_name, pattern, action, listed_at, expires_at in sorted(
        changes, key=change_sort_key
    ):
        if listed_at <= as_of and f".{pattern}/" in f".{url}/":
            state[list_name, pattern] = (
                action if expires_at is None or as_of < expires_at else "remove"
            )
    active_rules = [
        (pattern.count("."), pattern.count("/"), action == "block", pattern)
        for (_, pattern), action in state.items()
        if action != "remove"
    ]
    return max(active_rules)[2:] if active_rules else (False, None)


def test_builds_validity_intervals_from_changes(spark):
    changes = [
        ("spam", "A.test", "block", 1, None),
        ("spam", "a.test/", "remove", 3, None),
        ("spam", "a.test", "block", 5, 7),
        ("spam", "a.test", "block", 5, 6),
        ("spam", "a.test", "remove", 5, None),
        (None, "https://a.test/x/", "allow", 2, None),
        ("spam", "expired.test", "block", 4, 4),
        ("spam", None, "block", 1, None),
        ("spam", "", "block", 1, None),
        ("spam", "b.test", None, 1, None),
        ("spam", "b.test", "block", None, None),
    ]
    assert rows(
        url_lists.build_validity_intervals(create_changes_df(spark, changes * 2))
    ) == [
        ("a.test", "spam", "block", day_to_timestamp(1), day_to_timestamp(3), 2, 0),
        ("a.test", "spam", "block", day_to_timestamp(5), day_to_timestamp(7), 2, 0),
        ("a.test/x", None, "allow", day_to_timestamp(2), None, 2, 1),
    ]


def test_interval_boundaries_rule_precedence_and_edge_case_urls(spark):
    changes = [
        ("spam", "a.test", "block", 2, 5),
        (None, "a.test/ok", "allow", 0, None),
        ("friends", "a.test", "allow", 0, None),
    ]
    cases = [
        ("http://a.test", 1, False, "a.test"),
        ("http://a.test", 2, True, "a.test"),
        ("http://a.test", 2, True, "a.test"),
        ("http://a.test", 5, False, "a.test"),
        (" HTTPS://me@WWW.A.test.:8080/x y?q=/ok#f", 3, True, "a.test"),
        ("a.test//ok/deep", 3, False, "a.test/ok"),
        ("a.test/okay", 3, True, "a.test"),
        ("http://" + "x." * 5_000 + "a.test" + "/y" * 50_000, 3, True, "a.test"),
        ("http://nota.test", 3, False, None),
        ("http://a.test@b.test/a.test", 3, False, None),
        ("http://a.test", None, False, None),
        (None, 3, False, None),
        ("", 3, False, None),
        ("://%%", 3, False, None),
    ]
    assert get_block_decisions(spark, [case[:2] for case in cases], changes) == [
        case[2:] for case in cases
    ]


def test_skewed_host_with_long_history_matches_changelog_replay(spark):
    rng = random.Random(0)

    def generate_url():
        host = rng.choice(
            ["hot.test"] * 4 + ["www.hot.test", "b.test", "m.b.test", "c.test"]
        )
        return host + rng.choice(["", "/en", "/en/1", "/fr"])

    changes = [
        (
            rng.choice("xy"),
            generate_url(),
            rng.choice(url_lists.ACTIONS),
            listed_at,
            expires_at,
        )
        for listed_at in rng.choices(range(60), k=250)
        for expires_at in [rng.choice([None, listed_at + 3])]
    ]
    fetches = [(generate_url(), rng.randrange(-2, 65)) for _ in range(900)]
    with as_on_a_cluster(spark):
        actual = get_block_decisions(spark, fetches, changes)
    assert actual == [
        replay_changes(url, fetched_at, changes) for url, fetched_at in fetches
    ]


def test_empty_tables(spark):
    assert get_block_decisions(spark, [("a.test", 1)], []) == [(False, None)]
    assert get_block_decisions(spark, [], [("spam", "a.test", "block", 0, None)]) == []
