"""Vector searches, the similarity join and the classifiers against brute force or held-out rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from closekit.llm import exact_search, projected_search, quality, similarity_join, toxicity
from closekit.llm.components import components
from closekit.llm.words import word_hashes


@pytest.fixture(scope="module")
def vectors(spark):
    made = np.random.default_rng(1).normal(0, 300, (1500, 16)).round()
    made[100:160] = made[99]  # equal vectors, so ties
    rows = [(n, x.tolist()) for n, x in enumerate(made)]
    odd = [(5000, None), (5001, []), (5002, [None] * 16), (5003, [float("nan")] * 16), (5004, [float("inf")] * 16)]
    return spark.createDataFrame(rows + odd, "id long, vector array<double>"), made


def expected(made: np.ndarray, step: int, k: int) -> list[tuple]:
    found = []
    for q in range(0, len(made), step):
        scores = made @ made[q]
        order = [n for n in np.lexsort((np.arange(len(made)), -scores)) if n != q][:k]
        found += [(q, rank, int(n), scores[n]) for rank, n in enumerate(order, 1)]
    return found


def test_exact_search_equals_brute_force(vectors):
    table, made = vectors
    got = exact_search.largest_products(table, table.where("id % 33 = 0"), 7).collect()
    assert sorted(map(tuple, got)) == expected(made, 33, 7)
    assert exact_search.largest_products(table.limit(0), table.limit(0), 7).count() == 0
    alone = exact_search.largest_products(table.where("id = 3"), table.where("id = 3"), 7)
    assert alone.count() == 0


def test_projected_search_finds_nearly_all(vectors):
    table, made = vectors
    got = projected_search.near_vectors(table, table.where("id % 33 = 0"), 7).collect()
    wanted = {(q, n) for q, _, n, _ in expected(made, 33, 7)}
    assert len(got) == len(wanted)
    assert len(wanted & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(wanted)
    assert all(r.score == pytest.approx(made[r.query_id] @ made[r.vec_id]) for r in got)


def test_searches_leave_out_rows_without_an_id_and_ask_once_per_id(vectors):
    table, _ = vectors
    some = table.where("id < 40")
    odd = some.union(some.selectExpr("cast(null as long)", "vector"))
    asked = some.where("id in (3, 4)")
    for search in (exact_search.largest_products, projected_search.near_vectors):
        plain = search(some, asked, 5).collect()
        assert sorted(search(odd, asked.union(asked), 5).collect()) == sorted(plain)
        assert len(plain) == 10


def test_rows_that_share_an_id_ask_and_are_found_one_by_one(spark):
    table = spark.createDataFrame([(1, [9.0, 1.0]), (1, [8.0, 2.0]), (2, [1.0, 9.0])], "id long, vector array<double>")
    for search in (exact_search.largest_products, projected_search.near_vectors):
        got = sorted(map(tuple, search(table, table.where("id = 1"), 2).collect()))
        assert got == [(1, 1, 1, 74), (1, 1, 1, 74), (1, 2, 2, 18), (1, 2, 2, 26)]


def test_chi_square_quantile():
    assert projected_search.chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)


def test_components_are_those_of_a_plain_search(spark):
    random.seed(3)
    links = [(random.randrange(300), random.randrange(300)) for _ in range(200)] + [(n, n + 1) for n in range(1000, 1100)]
    least = {x: x for link in links for x in link}
    for _ in links:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert got == {x: least[x] for x in linked}


def test_join_equals_brute_force_also_in_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "TILE", 16)  # so that the group needs many tiles
    random.seed(4)
    word = lambda: "".join(random.choices("abcdefgh", k=5))
    base = [word() for _ in range(150)]
    texts = ["", None, "...", "one two", "One, two!", "x " * 40]
    for _ in range(60):
        near = list(base)
        for _ in range(random.randrange(4)):
            near[random.randrange(150)] = word()
        texts.append(" ".join(near))
    texts += [" ".join(word() for _ in range(50)) for _ in range(40)] + texts[6:9]
    rows = [(n, text, "x") for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")

    sets = [set(similarity_join.ngrams(text).tolist()) for text in texts]
    links, least = Counter(), list(range(len(texts)))
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in range(5):
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    got = sorted(map(tuple, similarity_join.similar_documents(docs).collect()))
    assert got == [(n, least[n], links[n]) for n in range(len(texts))]
    assert similarity_join.similar_documents(docs.limit(0)).count() == 0


def test_a_chain_of_similar_texts_costs_in_proportion_to_its_length(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "TILE", 16)
    words = [f"w{n}" for n in range(15 * 160 + 200)]
    docs = spark.createDataFrame([(n, " ".join(words[15 * n : 15 * n + 200])) for n in range(160)], "doc_id long, text string")
    got = sorted(map(tuple, similarity_join.similar_documents(docs).collect()))
    assert got == [(n, 0, 1 if n in (0, 159) else 2) for n in range(160)]

    # each text shares a band with the next alone, so it visits three tiles at most, however many there are
    members = spark.range(2000).selectExpr("id AS node", "CAST(id % 125 AS INT) AS tile", "125 AS tiles", "array(id, id + 1) AS bands")
    visits = [tuple(row) for row in similarity_join.tile_pairs(members).collect()]
    assert len(visits) == len(set(visits)) == 3 * 2000 - 2
    assert {(low, high) for node, low, high in visits if node == 7} == {(6, 7), (7, 7), (7, 8)}


def test_all_pruning_tests_together_lose_less_than_the_bands():
    like, rows, values = similarity_join.SIMILARITY, similarity_join.ROWS, similarity_join.BANDS * similarity_join.ROWS
    chances = {0: 1.0}  # of a pair at the least similarity that is still there, by equal values
    for start in range(0, values, 2 * rows):
        more = min(2 * rows, values - start)
        after = Counter()
        for equal, chance in chances.items():
            for n in range(more + 1):
                after[equal + n] += chance * math.comb(more, n) * like**n * (1 - like) ** (more - n)
        chances = {n: chance for n, chance in after.items() if n >= similarity_join.least_matches(start + more)}
    assert 1 - sum(chances.values()) < (1 - like**rows) ** similarity_join.BANDS


def test_one_row_of_each_class_stays(spark):
    words = [" ".join(f"{name}{n}" for n in range(60)) for name in "abcd"]
    near = words[0] + " more"
    rows = [
        (1, words[0]), (2, near), (2, words[1]), (None, near), (None, words[2]), (None, words[2]), (4, words[3]), (4, words[3]),
        (5, ""), (6, None), (6, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as count", "'x' as component")
    got = similarity_join.one_of_each_class(docs)
    assert got.columns == docs.columns
    expected = [(1, words[0]), (2, words[1]), (None, words[2]), (4, words[3]), (5, ""), (6, None), (6, None)]
    assert sorted(map(str, ((r.doc_id, r.text) for r in got.collect()))) == sorted(map(str, expected))
    links = [r.links for r in similarity_join.similar_documents(docs).collect() if r.doc_id is None]
    assert sorted(links) == [1, 1, 2]


def test_words_beyond_a_segment_hash_alike(monkeypatch):
    text = "some words, and more " * 100
    whole = word_hashes(text, signs=True)
    monkeypatch.setattr("closekit.llm.words.SEGMENT", 256)
    assert (word_hashes(text, signs=True) == whole).all()
    assert len(word_hashes(None)) == len(word_hashes("")) == len(word_hashes(" \n")) == 0


def made_up(n: int, spoil) -> tuple[list[str], np.ndarray]:
    """Made-up texts of which every other is spoilt in one place."""
    random.seed(n)
    texts = []
    for m in range(n):
        words = ["".join(random.choices("abcde", k=3)) for _ in range(random.randrange(20, 300))]
        if m % 2:
            spoil(words)
        texts.append(" ".join(words))
    return texts, np.arange(n) % 2.0


def test_quality_model_learns_from_document_labels():
    def junk(words):
        at = random.randrange(len(words))
        words[at : at + 60] = ["%%%", "buy", "|"] * 20

    weights = quality.train(*made_up(300, junk))
    texts, labels = made_up(101, junk)
    assert ((quality.scores(weights, texts) >= 0.5) == labels).mean() > 0.95
    odd = quality.scores(weights, [None, "", "a", "long " * 50_000])
    assert ((odd >= 0) & (odd <= 1)).all()


def test_toxicity_model_finds_one_word_and_new_forms_of_it():
    def insult(words):  # an invented insult, with endings that vary
        words[random.randrange(len(words))] = "zork" + random.choice(["", "ed", "ing", "est", "y", "ish"])

    texts, labels = made_up(600, insult)
    model = toxicity.train(texts, labels, ["en"] * 600)
    texts, labels = made_up(101, insult)
    scores = [toxicity.sigmoid(toxicity._logit(model, text) - model["middle"]) for text in texts]
    assert ((np.array(scores) >= 0.5) == labels).mean() > 0.95
    assert toxicity._logit(model, "abc zorkable") > toxicity._logit(model, "abc abcable")
    assert all(np.isfinite(toxicity._logit(model, text)) for text in (None, "", "word " * 100_000))
