"""Each text operator against a plain computation on small made-up rows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from corpus_pipeline import cut_repeats
from retail_analytics.llm import archives, decontamination, fingerprints, main_text, packing, repeats, token_totals, toxicity
from retail_analytics.llm.texts import Texts

ROWS = "doc_id long, text string, score string"
LONG = "A sentence of the main text, which is long enough to tell. Another one follows it, and it ends here."
ODD = [(1, None, "a"), (2, "", None), (3, " \n", "b"), (3, " \n", "b"), (None, "Some words here.", None)]


def test_salvage_recovers_records_around_damage():
    members = [archives.member(archives.record(str(i), "http://a.example/", b"page %d " % i * 40, None, "2026-01-01T00:00:00Z")) for i in range(4)]
    damaged = bytearray(b"".join(members))
    damaged[len(members[0]) + 40] ^= 255  # deliberately corrupted
    found = list(archives.salvage(bytes(damaged)))
    assert [r.get("record_id") for r in found] == ["0", None, "2", "3"]
    assert (found[1]["kind"], found[1]["offset"], found[1]["length"]) == ("gap", len(members[0]), len(members[1]))


def test_salvage_recovers_the_other_records_of_a_member():
    records = [archives.record(str(i), "http://a.example/", b"page %d " % i * 4000, None, "2026-01-01T00:00:00Z") for i in range(4)]
    ids = lambda data: [r.get("record_id") for r in archives.salvage(data)]
    spoilt = records[1].replace(b"page 1 page 1", b"page 1 page 9", 1)  # deliberately corrupted
    whole = archives.member(b"".join(records))
    assert ids(archives.member(records[0] + spoilt + records[2] + records[3])) == ["0", None, "2", "3"]
    # Deliberately cut off, and with a wrong checksum; another member follows the second.
    rng = np.random.default_rng(1)
    mixed = [archives.record(str(i), None, rng.bytes(9000), None, "2026-01-01T00:00:00Z") for i in range(4)]
    packed = archives.member(b"".join(mixed))
    assert ids(packed[: len(packed) * 5 // 8]) == ["0", "1", None]
    import gzip
    plain = bytearray(gzip.compress(b"".join(records)))
    plain[-6] ^= 255
    assert [i for i in ids(bytes(plain) + whole) if i] == ["0", "1", "2", "3"] * 2


def test_archives_return_what_was_written(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "_FILE_BYTES", 3000)
    rows = [(i, f"http://a.example/{i} x", ["same text", None, f"text {i} é"][i % 3] , "x") for i in range(60)] + [(None, None, "no id", "y"), (60, "u", "z" * 500_000, "part")]
    df = spark.createDataFrame(rows, "record_id long, uri string, payload string, part string")
    archives.write_archives(df.coalesce(2), f"{tmp_path}/a")
    found = archives.read_archives(spark, f"{tmp_path}/a").collect()
    last = {payload or "": max(r[0] for r in rows if r[2] == payload and r[0] is not None) for payload in {r[2] for r in rows[:60]}}
    want = []
    for record_id, _, payload, _ in rows:
        payload = payload or ""
        refers_to = last.get(payload, record_id) if last.get(payload, record_id) != record_id else None
        want.append((str(record_id), "revisit" if refers_to is not None else "response", str(refers_to), archives.digest(payload.encode()), len(payload.encode())))
    assert sorted((str(r.record_id), r.record_type, str(r.refers_to), r.payload_digest, r.payload_bytes) for r in found) == sorted(want)
    assert len({r.path for r in found}) > 2
    archives.write_archives(df.limit(0), f"{tmp_path}/b")
    assert archives.read_archives(spark, f"{tmp_path}/b").collect() == []


def test_packing_keeps_every_id_once_within_all_limits():
    rng = np.random.default_rng(3)
    tokens = rng.integers(1, 300, 200)
    prompts = rng.integers(0, 100, 200)
    seen = [[] for _ in tokens]
    for sequence in packing.fill(tokens, prompts, (256, 5, 150)):
        loss = sum(n - min(max(prompts[i] - s, 0), n) for i, s, n in sequence)
        assert sum(n for _, _, n in sequence) <= 256 and len(sequence) <= 5 and loss <= 150
        for part in packing.without_padding(sequence, 256):
            total = sum(n for _, _, n in part)
            assert total & (total - 1) == 0
            for i, s, n in part:
                seen[i] += range(s, s + n)
    assert [sorted(x) for x in seen] == [list(range(n)) for n in tokens]


def test_packing_of_odd_rows(spark):
    df = spark.createDataFrame(ODD, ROWS)
    pieces = packing.pack_texts(df, packing.default_tokenizer()).collect()
    assert sorted(p["doc_tokens"] for p in pieces)[:4] == [1, 1, 1, 1]
    assert packing.pack_texts(df.limit(0), packing.default_tokenizer()).count() == 0


def test_toxicity_learns_words_and_scores_odd_rows(spark):
    rng = random.Random(1)
    plain = lambda: " ".join(rng.choices(["red", "blue", "green", "tree", "house", "sea"], k=30))
    rows = [(i, plain() + (" zork" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.train_toxicity(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    tests = [*ODD, (8, "the ZORK " + plain(), None), (9, plain(), None)]
    scores = {(r["doc_id"], r["text"]): r["score"] for r in toxicity.score_toxicity(spark.createDataFrame(tests, ROWS), model).collect()}
    assert scores[tests[-2][:2]] > 0.5 > scores[tests[-1][:2]]
    assert all(0 <= s <= 1 for s in scores.values())


def _without_repeats(rows):
    """Id, removed bytes and the rest of each text, by a search for every string."""
    raw = [(t or "").encode() for _, t in rows]
    starts: dict[bytes, int] = {}
    for data in raw:
        for i in range(len(data) - 399):
            starts[data[i : i + 400]] = starts.get(data[i : i + 400], 0) + 1
    expected = []
    for (doc_id, _), data in zip(rows, raw):
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 399):
            if starts[data[i : i + 400]] > 1:
                gone[i : i + 400] = True
        expected.append((doc_id, int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes()))
    return sorted(expected)


def test_repeats_equal_a_search_for_every_string(spark):
    rng = random.Random(2)
    text = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    shared = text(700)
    rows = [(1, text(300) + shared + text(200)), (2, shared[50:600] + text(400)), (3, "ab" * 600), (4, None), (5, text(900)), (5, "x")]
    rows += [(6, rows[0][1][:500] + "!" + rows[0][1][501:]), (7, "")]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_removed"], bytes(r["kept"])) for r in found) == _without_repeats(rows)


def test_a_common_passage_is_compared_in_bounded_groups(spark, monkeypatch):
    # Made-up texts: one passage in all, with other text around it.
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdefgh", k=n))
    shared = text(420)
    rows = [(i, text(60) + shared + text(60)) for i in range(1500)]
    dealt = []

    def record(df, *by):
        dealt.append(df.groupBy(*by).count().agg({"count": "max"}).first()[0])
        return repartition(df, *by)

    df = spark.createDataFrame(rows, "doc_id long, text string")
    repartition = type(df).repartition
    monkeypatch.setattr(type(df), "repartition", record)
    found = repeats.without_repeats(df).collect()
    assert sorted((r["doc_id"], r["n_removed"], bytes(r["kept"])) for r in found) == _without_repeats(rows)
    assert dealt and max(dealt) <= 512


def test_passages_of_over_fifty_words_are_cut(spark):
    # Made-up texts: two passages of 300 bytes that repeat, one of many words and one of few.
    rng = random.Random(6)
    words = lambda n, size: " ".join("".join(rng.choices("abcdefgh", k=size)) for _ in range(n))
    many, few = words(60, 4), words(30, 9)
    own = [f"{i}{words(40, 6)}{i}" for i in range(8)]
    rows = [(1, f"{own[0]}\n{many}\n{own[1]}"), (2, f"{own[2]}\n{many}\n{own[3]}"), (3, f"{own[4]}\n{few}\n{own[5]}"), (4, f"{own[6]}\n{few}\n{own[7]}"), (5, None)]
    kept = cut_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "length(text) n_chars"), "").collect()
    assert {r["doc_id"]: r["text"] for r in kept} == {1: own[0] + own[1], 2: own[2] + own[3], **dict(rows[2:])}


def test_leaks_are_found_exact_and_edited(spark):
    rng = random.Random(4)
    words = lambda n: ["".join(rng.choices("klmnop", k=6)) for _ in range(n)]
    item, other = words(40), words(40)
    edited = [*item[:20], "changed", *item[21:]]
    rows = [(1, " ".join(words(50) + item + words(9))), (2, " ".join(edited + words(30))), (3, " ".join(words(90))), *[r[:2] for r in ODD[:3]]]
    found = decontamination.benchmark_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None)], "item_id long, text string"),
        similarity=0.7,
    )
    assert {(r["doc_id"], r["item_id"], r["start"]) for r in found.collect()} >= {(1, 7, 50), (2, 7, 0)}
    assert {r["doc_id"] for r in found.collect()} <= {1, 2}


def test_hashing_a_text_takes_little_more_memory_than_its_result():
    data = np.random.default_rng(1).integers(97, 123, 1_000_000).astype(np.uint8)
    words = Texts(data, np.array([0, len(data)]))
    words.prefix_hash()
    tracemalloc.start()
    size = words.prefix_hash().nbytes
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2.2 * size


def test_fingerprints_of_equal_texts_are_equal(spark):
    df = spark.createDataFrame([(i, f"alpha beta w{i % 5} w{i % 7} w{i % 3}", None) for i in range(50)] + ODD, ROWS)
    prints = fingerprints.fingerprints(df, fingerprints.lexicon(df, most=0.9)).collect()
    assert len(prints) == len({r["key"] for r in prints}) == df.na.fill("", "text").select("text").distinct().count()


@pytest.mark.parametrize("page, text", [
    ("", ""),
    ("No markup here, just a line of text.", "No markup here, just a line of text."),
    ("<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One,  two.<p>Three<script>x='</p>'</script></article><footer>&copy; me</footer>", "A & B\n\nOne, two.\n\nThree"),
    # Made-up pages with end tags left out, formulas and needless end tags.
    ("<html><head><title>T</title><meta charset=utf-8><style>a{}</style><body><article><p>" + LONG + "</article>", LONG),
    ("<button>Menu<article><p>" + LONG + "</p></article><footer><button>Up</button></footer>", LONG),
    ("<noscript><img src=x><article><p>" + LONG + "</p></article>", LONG),
    ("<article><p>" + LONG + " Here <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</article>", LONG + " Here x=2 holds."),
    ("<article>" + "</b></x></section>" * 20_000 + "<p>" + LONG + "</article>", LONG),
])
def test_main_text(page, text):
    assert main_text.main_text(page, main_text.train_page_model(main_text.labelled_pages())) == text


def test_token_totals_count_a_repeated_batch_once(spark, tmp_path):
    schema = "source string, lang string, tokenizer string, before long, after long"
    folder = str(tmp_path / "totals")
    first = spark.createDataFrame([("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), (None, "en", "v1", None, 1)], schema)
    second = spark.createDataFrame([("a", "en", "v1", 10, 12), ("a", "en", "v1", 5, None)], schema)
    for batch, changes in (("1", first), ("2", second), ("2", second), ("3", first.limit(0))):
        token_totals.commit(changes, folder, batch)
    found = {(r["source"], r["documents"], r["tokens"]) for r in token_totals.totals(spark, folder).collect()}
    assert found == {("a", 1, 12), (None, 1, 1)}
