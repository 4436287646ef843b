"""Songs played together, with sessions of every length, against counting all pairs."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import pytest

from playmart.plans import affinity, audience

LOG = "sessionId long, userId string, artist string, song string, page string, itemInSession long, ts long"


def _made_up_plays() -> list[tuple]:
    """Sessions of 1 to 60 songs, three of which hold most songs there are."""
    rng = Random(4)
    rows = []
    for session, size in enumerate([60, 55, 50, *(rng.choice([1, 2, 3, 5, 9, 14]) for _ in range(60))]):
        for item, n in enumerate(rng.choices(range(80), k=size)):
            rows.append((session, str(session % 7), f"artist {n % 9}", f"song {n}", "NextSong", item, session * 10_000 + item))
    return [*rows, (900, "1", "alone", "alone", "NextSong", 0, 1), (1, "1", None, "x", "NextSong", 99, 1), (1, "1", "a", "x", "Home", 98, 1)]


def _all_pairs(rows: list[tuple]) -> set[tuple]:
    sessions = defaultdict(set)
    for session, _, artist, song, page, *_ in rows:
        if page == "NextSong" and artist and song:
            sessions[session].add((artist, song))
    counts = defaultdict(Counter)
    for songs in sessions.values():
        for a, b in permutations(songs, 2):
            counts[a][b] += 1
    return {
        (*a, rank, *b, n)
        for a, partners in counts.items()
        for rank, (b, n) in enumerate(sorted(partners.items(), key=lambda p: (-p[1], p[0]))[:10], 1)
    }


@pytest.mark.parametrize("long_session", [0, 8, 1000])
def test_partners_equal_those_of_all_pairs(spark, long_session):
    rows = _made_up_plays()
    found = affinity.songs_played_together(spark.createDataFrame(rows, LOG), long_session=long_session).collect()
    assert len(found) == len(set(map(tuple, found))) and set(map(tuple, found)) == _all_pairs(rows)


def test_one_very_long_session(spark):
    rows = [(1, "5", "a", f"{n:05}", "NextSong", n, n) for n in range(20_000)]
    found = affinity.songs_played_together(spark.createDataFrame(rows, LOG))
    assert found.count() == 200_000
    assert [r.with_song for r in found.where("song = '00003'").orderBy("rank").collect()] == [f"{n:05}" for n in range(11) if n != 3]
    assert affinity.recommended_songs(spark.createDataFrame(rows, LOG)).isEmpty()


def _exchanges(df) -> list[str]:
    """The lines of the plan that say by what rows are sent to other tasks."""
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]


def test_pairs_are_sent_as_lists(spark):
    log = spark.createDataFrame(_made_up_plays(), LOG)
    sent = _exchanges(affinity.songs_played_together(log))
    assert any("hashpartitioning(id" in line for line in sent)
    assert not any("kind" in line and "with_id" in line for line in sent)


def test_offers_to_a_user_are_sent_as_lists(spark, monkeypatch):
    monkeypatch.setattr(affinity, "ENTRIES_PER_TASK", 100)
    log = spark.createDataFrame(_made_up_plays(), LOG)
    sent = _exchanges(affinity.recommended_songs(log))
    assert any("hashpartitioning(user_id" in line and "REPARTITION_BY_NUM" in line for line in sent)


def test_sessions_without_id_or_with_several_users(spark):
    rows = [(None, "1", "a", "x"), (None, "2", "a", "y"), (5, "1", "a", "x"), (5, "2", "a", "x"), (5, "2", "a", "y"), (6, "3", "a", "x"), (6, "3", "a", "z")]
    log = spark.createDataFrame([(*r, "NextSong", 0, 0) for r in rows], LOG)
    assert {(r.song, r.with_song, r.sessions) for r in affinity.songs_played_together(log).collect()} == {
        ("x", "y", 2), ("y", "x", 2), ("x", "z", 1), ("z", "x", 1)
    }
    assert {(r.user_id, r.song, r.score) for r in affinity.recommended_songs(log).collect()} == {(1, "y", 2), (1, "z", 1), (2, "z", 1), (3, "y", 2)}


def test_skips_are_found_across_ranges_of_items(spark, sf_small):
    log = spark.read.parquet(f"{sf_small}/play_log.parquet")
    whole = sorted(map(tuple, audience.song_skip_counts(log).collect()))
    assert sum(r[3] for r in whole) > 0
    assert sorted(map(tuple, audience.song_skip_counts(log, range_items=3).collect())) == whole
