"""Periodic runs against comparing every word with every later one."""

from __future__ import annotations

import hashlib
import random
import time

from claimlens.llm.periodic_runs import MIN_WORDS, find_periodic_runs, periodic_runs, run_report


def runs_of_all_lags(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        for at in range(len(words) - lag + 1):
            if at == len(words) - lag or words[at] != words[at + lag]:
                length = at - start + lag
                if at > start and length >= max(MIN_WORDS, 2 * lag):
                    found.setdefault((start, length), lag)
                start = at + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng: random.Random) -> list[bytes]:
    """Words with planted repeats of repeats, over few or many different words."""
    words = [b"%d" % rng.randrange(rng.choice([2, 3, 30, 5000])) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 4)):
        at, size = rng.randint(0, len(words)), rng.randint(1, 70)
        part = words[at : at + size]
        words[at:at] = part * rng.randint(1, 4) + part[: rng.randint(0, size)]
        words = words[:700]
    return words


def test_runs_equal_those_of_all_lags():
    rng = random.Random(6)
    found = 0
    for _ in range(3000):
        words = made_up_words(rng)
        expected = runs_of_all_lags(words)
        assert periodic_runs(words) == expected
        found += len(expected)
    assert found > 3000


def test_long_texts_take_little_time():
    rng = random.Random(7)
    period = [b"%d" % rng.randrange(300) for _ in range(30_000)]
    begin = time.perf_counter()
    assert periodic_runs(period * 5) == [(0, 150_000, 30_000)]
    assert periodic_runs([b"a", b"b"] * 100_000) == [(0, 200_000, 2)]
    assert time.perf_counter() - begin < 30


def test_table_with_odd_rows(spark):
    rows = [
        (1, "a b " * 7 + "end", "x"),
        (2, None, "x"),
        (3, " \n", "x"),
        (None, "one two", "x"),
        (1, "a b " * 7 + "end", "x"),
        (4, "w\u00a0w " * 12, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(map(tuple, find_periodic_runs(docs).collect()), key=repr)
    plain = [(i, [tuple(r) for r in runs], text) for i, runs, text in found]
    assert plain == [
        (1, [(0, 14, 2)], "a b end"),
        (1, [(0, 14, 2)], "a b end"),
        (2, [], ""),
        (3, [], ""),
        (4, [(0, 12, 1)], "w\u00a0w"),
        (None, [], "one two"),
    ]
    assert find_periodic_runs(docs.limit(0)).count() == 0


def test_report_names_the_longest_run(spark):
    text = "x y z " * 5 + "| " + "a " * 15 + "| " + "b c " * 6
    report = run_report(spark.createDataFrame([(1, text), (2, "")], "doc_id long, text string")).orderBy("doc_id").collect()

    def sha(s: str) -> str:
        return hashlib.sha256(s.encode()).hexdigest()

    assert tuple(report[0]) == (1, 3, 0, 15, 3, 5000, sha("0,15,3\n16,15,1\n32,12,2\n"), sha("x y z | a | b c"))
    assert tuple(report[1]) == (2, 0, None, None, None, None, sha(""), sha(""))
