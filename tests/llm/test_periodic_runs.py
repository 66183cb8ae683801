"""Runs against a search that tries every period at every place."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from closekit.llm.periodic_runs import periodic_runs, runs_of_texts, without_repeats

repeated = st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=6), st.integers(1, 9)).map(lambda x: x[0] * x[1])
texts = st.lists(repeated, max_size=6).map(lambda parts: [word for part in parts for word in part])


def runs_by_trial(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        equal = [words[n] == words[n + period] for n in range(len(words) - period)]
        start = None
        for n, same in enumerate([*equal, False]):
            if same and start is None:
                start = n
            elif not same and start is not None:
                if n + period - start >= max(6, 4 * period):
                    found.setdefault((start, n + period), period)
                start = None
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda run: (run[0], run[2]))


@settings(max_examples=400, deadline=None)
@given(st.lists(texts, min_size=1, max_size=4))
def test_finds_every_run_of_every_text(many):
    assert runs_of_texts(many) == [runs_by_trial(words) for words in many]


def test_long_runs_and_many_short_ones_take_no_quadratic_time():
    assert runs_of_texts([["a", "b"] * 100_000]) == [[(0, 200_000, 2)]]
    words = [word for n in range(20_000) for word in [str(n), *"aaaaaa"]]
    assert runs_of_texts([words]) == [[(7 * n + 1, 6, 1) for n in range(20_000)]]


def test_says_once_what_a_run_repeats():
    words = "he said no no no no no no and left".split()
    assert without_repeats(words, runs_of_texts([words])[0]) == "he said no and left"


def test_keeps_rows_and_columns_and_defines_texts_without_words(spark):
    # a no-break space parts no words
    rows = [(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, " \n ", None), (None, "a\u00a0b c " * 4, "y")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string").withColumnRenamed("runs", "collapsed")
    found = sorted(map(tuple, periodic_runs(docs).collect()), key=str)
    assert found == [(1, [], ""), (2, [], ""), (2, [], ""), (3, [], ""), (None, [(0, 8, 2)], "a\u00a0b c")]
    assert periodic_runs(docs.limit(0)).collect() == []
