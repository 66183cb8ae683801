"""Finding stretches of a text that repeat themselves, such as a sentence said again and again.

A run is a stretch of words with a smallest period that fits at least four times
and that no neighbouring word extends. Two suffixes of a text are a maximal pair
if they agree for some words and neither the word before nor the one after does.
Such a pair at distance p that agrees for 3 p words is a run of period p, from
the first suffix to where the agreement ends: nothing has to be extended.

Suffixes with common beginnings are joined bottom up along the LCP-interval
tree. Each interval knows its suffixes in order of place and the class of each,
the word to its left. When two intervals join, every suffix of the smaller one
looks for partners of another class within the distance that the agreement
allows. Closer than that, suffixes of an interval lie at even steps, and all but
the first of them have one left word, so two looks find every partner that counts.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.llm.tables import extended

#: Words are what stands between ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A run has at least this many words, and its period at least this many times.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: A pair of suffixes of any run agrees for this many words or more.
LEAST_COMMON = LEAST_WORDS - 1
#: Words whose suffixes are sorted together, unless one text has more.
WORDS_AT_ONCE = 250_000

#: Start, length and period of a run, in words.
Run = tuple[int, int, int]


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all suffixes in order, and how many words each has in common with the one before.

    Less than LEAST_COMMON words may be given as 0. Each text in `codes` must end
    with a word of its own. Ranks by the first 1, 2, 4... words are refined only
    where they are still alike, which in most texts are few.
    """
    order = codes.argsort(kind="stable")
    new = np.r_[True, codes[order[1:]] != codes[order[:-1]]]
    rank = np.empty(len(codes), "int32")
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    ranks, length = [rank], 1
    while not new.all():
        slots = np.flatnonzero(~new | np.r_[~new[1:], False])
        places = order[slots]
        key = rank[places].astype("int64") * len(codes) + rank[places + length]
        sorting = key.argsort(kind="stable")
        order[slots], key = places[sorting], key[sorting]
        new[slots] = np.r_[True, key[1:] != key[:-1]]
        rank = rank.copy()
        rank[order[slots]] = np.maximum.accumulate(np.where(new[slots], slots, 0))
        ranks.append(rank)
        length *= 2
    common = np.zeros(len(order), "int64")
    least = LEAST_COMMON.bit_length() - 1
    if least < len(ranks):
        alike = 1 + np.flatnonzero(ranks[least][order[1:]] == ranks[least][order[:-1]])
        above, below, agree = order[alike - 1], order[alike], np.zeros(len(alike), "int64")
        for level in range(len(ranks) - 1, -1, -1):
            agree += (ranks[level][above + agree] == ranks[level][below + agree]).astype("int64") << level
        common[alike] = agree
    return order, common


def close_groups(order: np.ndarray, common: np.ndarray) -> Iterator[tuple[list[int], list[int]]]:
    """Groups of suffixes with a common beginning in which some are close enough for a run."""
    linked = common >= LEAST_COMMON
    inside = linked | np.r_[linked[1:], False]
    order, common = order[inside], common[inside]
    starts = np.flatnonzero(common < LEAST_COMMON)
    if not len(starts):
        return
    group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(order)]))
    longest = np.maximum.reduceat(common, starts)
    by_place = np.lexsort((order, group))
    gap = np.diff(order[by_place], prepend=0)
    gap[starts] = len(order) + order.max() + 1
    near = np.minimum.reduceat(gap, starts) * (LEAST_TIMES - 1) <= longest
    ends = np.r_[starts[1:], len(order)]
    for start, end in zip(starts[near].tolist(), ends[near].tolist(), strict=True):
        yield order[start:end].tolist(), common[start:end].tolist()


def runs_of_group(places: list[int], common: list[int], left: np.ndarray) -> dict[tuple[int, int], int]:
    """The smallest period of each stretch (start, end) that a maximal pair of the group spans."""
    found: dict[tuple[int, int], int] = {}

    def join(one: list[int], other: list[int], agree: int) -> list[int]:
        few, many = (one, other) if len(one) < len(other) else (other, one)
        reach = agree // (LEAST_TIMES - 1)
        for place in few:
            after = bisect_left(many, place)
            partners = many[after : after + 1]
            before = bisect_left(many, place - reach, 0, after)
            if before < after:
                partners.append(many[before])
            for partner in partners:
                period = abs(partner - place)
                if period <= reach and left[partner] != left[place]:
                    start = min(partner, place)
                    stretch = (start, start + period + agree)
                    found[stretch] = min(period, found.get(stretch, period))
        if len(few) * 8 > len(many):
            many += few
            many.sort()
        else:
            for place in few:
                insort(many, place)
        return many

    # intervals still open, each with what it has in common with the one below
    intervals: list[tuple[int, list[int]]] = []
    for place, agree in zip(places, common, strict=True):
        while len(intervals) > 1 and intervals[-1][0] >= agree:
            joined, last = intervals.pop()
            intervals[-1] = (intervals[-1][0], join(intervals[-1][1], last, joined))
        intervals.append((agree, [place]))
    while len(intervals) > 1:
        joined, last = intervals.pop()
        intervals[-1] = (intervals[-1][0], join(intervals[-1][1], last, joined))
    return found


def runs_of_texts(texts: list[list[str]]) -> list[list[Run]]:
    """The runs of each text, given as words, by start and then period."""
    sizes = np.array([len(words) + 1 for words in texts])
    ends = np.cumsum(sizes) - 1
    codes = np.zeros(ends[-1] + 1, "int64")
    inside = np.ones(len(codes), bool)
    inside[ends] = False
    known, distinct = pd.factorize(np.array([word for words in texts for word in words], object))
    codes[inside] = known
    # every text ends with a word of its own, which also stands before the next one
    codes[ends] = len(distinct) + np.arange(len(texts))
    left = np.r_[-1, codes[:-1]]
    found: list[list[Run]] = [[] for _ in texts]
    for places, agree in close_groups(*suffix_order(codes)):
        for (start, end), period in runs_of_group(places, agree, left).items():
            text = int(np.searchsorted(ends, start))
            found[text].append((start - int(ends[text] - sizes[text] + 1), end - start, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def without_repeats(words: list[str], runs: list[Run]) -> str:
    """The words but for those that a run repeats, with single blanks between them."""
    if runs:
        stays = np.ones(len(words), bool)
        for start, length, period in runs:
            stays[start + period : start + length] = False
        words = [words[n] for n in np.flatnonzero(stays)]
    return " ".join(words)


def _portions(texts: list[str | None]) -> Iterator[list[list[str]]]:
    portion, size = [], 0
    for text in texts:
        portion.append(WORD.findall(text or ""))
        size += len(portion[-1])
        if size > WORDS_AT_ONCE:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `runs`, an array of (start, length, period), and `collapsed`, the text said once.

    Words are numbered from 0. `collapsed` leaves out each word that lies in a run
    after the run's first period. A null or empty text has no runs and an empty
    `collapsed`. The column `text` is left out of the result, other columns stay
    (but for any named runs or collapsed); every row counts on its own, repeated or not.
    """
    kept = [name for name in docs.columns if name not in (text, "runs", "collapsed")]
    schema = extended(docs.select(*kept).schema, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for words in _portions(batch["text of the row"].tolist()):
                runs = runs_of_texts(words)
                some = batch.iloc[done : done + len(words)][kept]
                done += len(words)
                yield some.assign(
                    runs=[[dict(zip(("start", "length", "period"), run, strict=True)) for run in of] for of in runs],
                    collapsed=[without_repeats(*pair) for pair in zip(words, runs, strict=True)],
                )

    return docs.select(*kept, F.col(text).alias("text of the row")).mapInPandas(find, schema)
