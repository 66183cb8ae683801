"""Packing, token files, mixing, sharding and page texts against plain versions on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closekit.llm import html_text, mixing, packing, quality, sharding, token_files, tokens, toxicity
from closekit.llm.queries import document_shards
from closekit.llm.tables import staged
from closekit.llm.tokens import TextEncoder, tokenizer_definition
from closekit.workspace import new_run_folder

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
#: Made up for the tests: runs of white space, signs, other scripts, and the name of a special token.
TEXTS = [
    "", " ", "a", "Two  blanks, then\n three\n\n  lines.", "x\x1c y\x1f z", "ΣΑΣ. café İ Å", ",a .b", "\"Hi\" <|endoftext|> don't",
    "word " * 700, None,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, None if n % 4 == 0 else f"s{n % 3}", n) for n, text in enumerate(TEXTS * 3)]
    # columns that clash with names used inside the operators
    return staged(spark.createDataFrame(rows, "doc_id long, text string, source string, length int").withColumn("ids", F.lit("x")), "docs")


def test_encoder_keeps_no_long_pieces_and_bounds_the_others_by_bytes(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 200_000)
    encoder = TextEncoder(tokenizer_definition(TOKENIZERS[1]))
    whole = Tokenizer.from_str(tokenizer_definition(TOKENIZERS[1]))
    texts = [text for n in range(40) for text in (f"{n}abc" * 5_000, " ".join(f"w{n}x{m}" for m in range(2_000)))] * 2
    for text, ids in zip(texts, encoder.encode_all(texts), strict=True):
        assert memoryview(ids).cast("I").tolist() == whole.encode(text, add_special_tokens=False).ids
    held = [*encoder._known.items(), *encoder._before.items()]
    assert max(len(piece) for piece, _ in held) <= tokens.LONGEST
    # two generations, each of which may go over by what one call adds
    assert len(held) < 40 * 2_000


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pieces_give_the_ids_of_whole_texts(name):
    definition = tokenizer_definition(name)
    whole = Tokenizer.from_str(definition)
    texts = [text or "" for text in TEXTS]
    for text, ids in zip(texts, TextEncoder(definition).encode_all(TEXTS), strict=True):
        assert list(memoryview(ids).cast("I")) == whole.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", TOKENIZERS)
def test_cuts_never_part_what_a_tokenizer_keeps_together(name):
    parts = [" ", "  ", "\n", "\t", "\r\n", "\xa0", "\x1f", ".", ",", "...", "***", "_", "-", "'", "'s", "'ll", "12", "\u00bd", "a", "The",
             "\u00e9", "\u00df", "\u0130", "\u03a3", "\u0251", "\u0301", "\u4e2d", "\u0439", "\U0001f600", "\u00d7"]
    chance = random.Random(7)
    texts = ["".join(chance.choices(parts, k=chance.randrange(30))) for _ in range(5_000)]
    definition = tokenizer_definition(name)
    whole = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    for text, ids, expected in zip(texts, TextEncoder(definition).encode_all(texts), whole, strict=True):
        assert memoryview(ids).cast("I").tolist() == expected.ids, text


@pytest.mark.parametrize("name", TOKENIZERS)
def test_a_repeated_word_is_looked_up_once_for_many_texts(name, monkeypatch):
    encoder, looked_up = TextEncoder(tokenizer_definition(name)), []
    join = encoder._join
    monkeypatch.setattr(encoder, "_join", lambda words: looked_up.extend(words) or join(words))
    texts = ["and one, and two, and \u00e9t\u00e9"] * 500
    assert len(set(encoder.encode_all(texts))) == 1
    assert len(looked_up) == len(set(looked_up)) <= 7


def test_new_words_are_cut_no_further_and_need_one_tokenizer():
    encoder, cut = TextEncoder(tokenizer_definition(TOKENIZERS[0])), []
    pattern = encoder._PIECE
    encoder._PIECE = type("Pattern", (), {"findall": lambda _, word: cut.append(word) or pattern.findall(word)})()
    list(encoder.encode_all(["seldom seen words"]))
    assert not cut and "_plain" not in vars(encoder)
    list(encoder.encode_all(["seldom\nseen <|endoftext|>", "b2b"]))
    assert list(filter(None, cut)) == ["b2b"] and "_plain" in vars(encoder)


def test_ids_leave_in_parts_and_unused_memory_is_given_back(monkeypatch):
    released = []
    pool = type("Pool", (), {"release_unused": lambda _: released.append(1)})()
    monkeypatch.setattr(tokens, "CHUNK", 1_000)
    monkeypatch.setattr(tokens.pa, "default_memory_pool", lambda: pool)
    columns = list(TextEncoder(tokenizer_definition(TOKENIZERS[0])).encode_columns(["word " * 50] * 100))
    assert sum(map(len, columns)) == 100 and max(map(len, columns)) <= 5
    assert len(released) == len(columns)


def test_pieces_are_the_documents_cut_after_their_end(docs):
    whole = Tokenizer.from_str(tokenizer_definition(TOKENIZERS[0]))
    expected = []
    for n, text in enumerate(TEXTS * 3):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        expected += [(n, at // 64, at, len(ids[at : at + 64]), ids[at : at + 64]) for at in range(0, len(ids), 64)]
    rows = packing.token_pieces(docs, tokenizer_definition(TOKENIZERS[0]), 64).collect()
    assert sorted((*r[:4], memoryview(r.ids).cast("I").tolist()) for r in rows) == expected


def test_packing_places_every_piece_once_without_gaps(docs):
    pieces = staged(packing.token_pieces(docs, tokenizer_definition(TOKENIZERS[0]), 64), "pieces")
    placed = packing.packed(pieces, 64)
    rows = placed.collect()
    assert Counter((r.doc_id, r.piece) for r in rows) == Counter((r.doc_id, r.piece) for r in pieces.collect())
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length, r.ids))
    for parts in bins.values():
        at = 0
        for offset, length, _ in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(bins) <= -(-sum(r.length for r in rows) // 64) + 1
    whole = {r.sequence_id: r.ids for r in packing.sequences(placed).collect()}
    assert whole == {k: b"".join(bytes(x[2]) for x in sorted(v)) for k, v in bins.items()}
    assert packing.packed(pieces.limit(0), 64).count() == 0


def test_token_files_round_trip_in_order_of_ids(spark, docs):
    definition = tokenizer_definition(TOKENIZERS[1])
    folder = new_run_folder(spark, "test-tokens")
    manifest = token_files.write_token_files(docs, definition, folder)
    rows = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.file_start + r.before)
    expected = TextEncoder(definition).encode_all(TEXTS * 3)
    assert [(r.doc_id, bytes(r.ids)) for r in rows] == [(n, ids + bytes(4)) for n, ids in enumerate(expected)]
    at = 0
    for r in rows:
        assert r.file_start + r.before == at
        at += len(r.ids) // 4
    empty = token_files.write_token_files(docs.limit(0), definition, f"{folder}-empty")
    assert token_files.read_token_files(empty).count() == 0


def test_dictionary_learns_from_the_whole_table(spark, monkeypatch):
    definition, samples = tokenizer_definition(TOKENIZERS[1]), []
    monkeypatch.setattr(token_files, "SAMPLES", 40)
    monkeypatch.setattr(token_files, "train_dictionary", lambda found: samples.extend(found) or b"")
    rows = [(n, "start " + f"{'first' if n < 200 else 'second'} " * 3_000) for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    token_files.write_token_files(docs, definition, new_run_folder(spark, "test-sample"))
    texts = [Tokenizer.from_str(definition).decode(memoryview(ids).cast("I").tolist()) for ids in samples]
    assert {word for text in texts for word in ("first", "second") if word in text} == {"first", "second"}
    assert sum(text.startswith("start") for text in texts) < len(texts) / 2


def test_token_file_refuses_another_dictionary(tmp_path):
    from pyarrow import fs

    store = fs.LocalFileSystem()
    writer = token_files.Writer(store.open_output_stream(str(tmp_path / "a")), b"")
    writer.add(7, b"\x01\x00\x00\x00")
    assert writer.close() == (1, 1)
    assert token_files.Reader(store.open_input_file(str(tmp_path / "a")), b"")[0] == b"\x01\x00\x00\x00"
    with pytest.raises(ValueError):
        token_files.Reader(store.open_input_file(str(tmp_path / "a")), b"other")


def test_budgets_reshare_what_a_source_cannot_give(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90), ("d", 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.budgets(sizes, (5, 2, 1), 1.5, 2.0).collect()}
    # 450 words over weights 5, 2, 1, 5, 2: a gives its most, 20, and d nothing; b, c and null share 430 as 2 : 1 : 2
    assert got == pytest.approx({"a": 20, "d": 0, None: 172, "b": 172, "c": 86})


def test_mix_comes_near_the_budgets_and_repeats(spark):
    rows = [(n, None if n % 7 == 0 else f"s{n % 3}", n % 11) for n in range(6000)]
    docs = staged(spark.createDataFrame(rows, "doc_id long, source string, size long"), "sizes")
    plan = mixing.thresholds(docs)
    taken = mixing.copies(docs, plan)
    sums = taken.groupBy("source").agg(F.sum(F.col("size") * F.col("mix_copies")).alias("taken"), F.first("mix_target").alias("target"))
    for r in sums.collect():
        assert abs(r.taken - r.target) <= 10
    assert taken.agg(F.max("mix_copies")).first()[0] <= 2
    assert sorted(taken.collect(), key=str) == sorted(mixing.copies(docs, mixing.thresholds(docs)).collect(), key=str)
    assert mixing.copies(docs.limit(0), mixing.thresholds(docs.limit(0))).count() == 0


def test_words_are_counted_like_the_pattern(spark):
    texts = [t for t in TEXTS if t is not None] + ["a b   c"]
    got = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").select(mixing.word_count(F.col("text"))).collect()
    assert [r[0] for r in got] == [len(re.findall(mixing.WORD, t)) for t in texts] + [0]


def test_shards_are_even_gapless_and_move_little(spark):
    rows = [(n, n * 7919 % 997 + 1) for n in range(20_000)]
    records = spark.createDataFrame(rows, "doc_id long, size long").withColumn("virtual_slot", sharding.slot_of(F.col("doc_id")))
    records = staged(records, "records")
    sizes = staged(sharding.slot_sizes(records), "sizes")
    first = staged(sharding.new_slot_map(sizes, 8), "map")
    assert first.count() == first.select("virtual_slot").distinct().count() == sharding.SLOTS
    held = defaultdict(list)
    for r in sharding.sharded(records, first, sizes).collect():
        held[r.shard].append((r.place, r["size"]))
    assert all(sorted(p for p, _ in x) == list(range(len(x))) for x in held.values())
    loads = [sum(s for _, s in x) for x in held.values()]
    assert len(loads) == 8 and max(loads) - min(loads) < 0.01 * sum(loads) / 8
    second = sharding.edited_slot_map(first, sizes, 9)
    both = second.join(first.withColumnRenamed("shard", "was"), "virtual_slot").collect()
    assert len(both) == sharding.SLOTS and {r.shard for r in both} == set(range(9))
    assert sum(r.shard != r.was for r in both) < sharding.SLOTS / 4


def test_document_shards_name_the_shard_after_growth(spark, mid_dir):
    rows = document_shards(spark, mid_dir).collect()
    assert {r.shard for r in rows} == set(range(8)) and {r.next_shard for r in rows} == set(range(9))
    assert len({(r.virtual_slot, r.next_shard) for r in rows}) == len({r.virtual_slot for r in rows})
    assert sum(r.shard != r.next_shard for r in rows) < len(rows) / 4


PAGE = (
    "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><li>Home</nav>"
    "<div class='cookie notice'>Accept <b>all</b></div>{}<footer>&copy; me</footer></body></html>"
)


def test_page_blocks_keep_the_article_only(spark):
    article = "<article><h1>A &amp; B</h1><p><b>one<br>two <p>three\n  &#233;</p><div class=comments>First!</div><form>x</form></article>"
    template = "<div>Our site is great</div>"
    rows = [(n, f"https://H.example:80/{n}", PAGE.format(f"{template}<div>Only page {n}</div>")) for n in range(6)]
    rows += [(10, "https://h.example/a", PAGE.format(template + article)), (11, None, None), (12, "x", ""), (13, None, "no <i>markup")]
    rows += [rows[6]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    got = sorted((r.page_id, r.text) for r in html_text.main_text(pages).collect())
    expected = [(n, f"Only page {n}") for n in range(6)] + [(10, "A & B\none two\nthree é")] * 2
    assert got == [*expected, (11, ""), (12, ""), (13, "no markup")]
    assert html_text.main_text(pages.limit(0)).count() == 0


def test_marks_leave_articles_and_their_headings_whole():
    def texts(html):
        return [text for text, *_ in html_text.page_blocks(html)]

    article = "<article><h2 id='search-methods'>How</h2><p class=notice>to <a id=search>search</a></p></article>"
    for wrapper in ("class='has-sidebar'", "class='sidebar wide'", "id=search", "role=search"):
        assert texts(f"<div {wrapper}><div>{article}</div></div>") == ["How", "to search"]
    assert texts("<article><h2 id=search>How</h2><section id=related>Work<div class=comments>First!</div></section></article>") == ["How", "Work"]
    assert texts("<article><p>one<div class='share'>Tell all</div>two</article>") == ["one", "two"]
    assert texts("<div class='sidebar'>Old</div>a <span class=ad>Buy</span>b<div data-id=ad>c</div>") == ["a b", "c"]


def test_articles_count_alone_only_where_they_are_most_of_the_text(spark):
    template, teaser = f"<div>{'Our site is great. ' * 9}</div>", "<article>Read this too</article>"
    rows = [(n, f"https://h.example/{n}", f"{template}<div>The long story of page {n}</div>{teaser}") for n in range(6)]
    rows += [(n, f"https://h.example/{n}", f"{template}<div>By {n}</div><article>A story of its own</article>") for n in range(6, 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.main_text(pages).collect()}
    stories = {n: f"The long story of page {n}\nRead this too" for n in range(6)}
    assert got == stories | dict.fromkeys(range(6, 9), "A story of its own")


def test_checksums_of_spark_are_those_of_zlib(spark):
    assert spark.range(1).select(F.crc32(F.lit(b"\x01\x02"))).first()[0] == zlib.crc32(b"\x01\x02")
    assert os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("page", [" <a b" * 200_000, "<" + "a" * 1_000_000, "<a \"'>x" * 100_000, "<b>" * 100_000 + "</i>" * 100_000])
def test_malformed_pages_take_no_quadratic_time(page):
    # made up: a megabyte in which no or few tags are closed
    start = time.process_time()
    html_text.page_blocks(page)
    assert time.process_time() - start < 10


def test_classifiers_work_without_labelled_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "en"), (2, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for some in (docs, docs.limit(0)):
        good = some.select(quality.quality_score(some, quality.quality_model(some, labels))).collect()
        toxic = some.select(toxicity.toxicity_score(some, toxicity.toxicity_model(some, labels))).collect()
        assert [row[0] for row in good] == [0.5] * len(good)
        assert all(row[0] < 0.01 for row in toxic)
