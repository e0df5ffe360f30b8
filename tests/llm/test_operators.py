"""Text operators against brute force, round trips and held-out labels; all texts are made up."""

from __future__ import annotations

import base64
import itertools
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ritma.llm import bpe, decontamination, line_quality, near_duplicates, quotes, repeats, rules, secrets
from ritma.llm import token_files, warc

LONG = " ".join(f"w{i * i % 97}" for i in range(400))
TEXTS = [
    None, "", " \n\t ", "one", "one", "ONE two three", "one two three",
    LONG, LONG, LONG + " end", "start " + LONG, LONG.upper(), LONG[:700], "é́ ſ 日本語 <|endoftext|> it's  12",
    "a\x1cb \x0b c d\n\n\n  e", " ".join(f"u{i}" for i in range(60)),
]
SCHEMA = "doc_id long, text string, places int, size int"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, None) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_encoding_equals_the_library(docs, empty):
    path = _path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    encoded = bpe.encode_documents(docs, path)
    rows = _by_id(bpe.decode_documents(encoded, path))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["token_ids"] == ids
        assert rows[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.round_trip_digests(empty, path).count() == 0


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    path = _path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    token_files.write_token_files(docs, str(tmp_path / "a"), path)
    rows, sums = _by_id(token_files.read_token_files(spark, str(tmp_path / "a"))), _by_id(
        token_files.read_checksums(spark, str(tmp_path / "a"))
    )
    start = 0
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (rows[i]["start"], rows[i]["token_ids"]) == (start, ids)
        assert sums[i]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_token_files(empty, str(tmp_path / "b"), path)
    assert token_files.read_checksums(spark, str(tmp_path / "b")).count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**i for i in range(30)] + [0])
    lengths = token_files.code_lengths(counts, 8)
    assert lengths[-1] == 0 and lengths[:-1].max() <= 8 and sum(2.0 ** -lengths[:-1].astype(float)) == 1


def _grams(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(docs, empty):
    sets = [_grams(t) for t in TEXTS]
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = _by_id(near_duplicates.near_duplicates(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in rows.items()} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)
    }
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_repeats_equal_brute_force(docs, empty):
    first, expected = {}, {}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        windows = [tuple(words[s : s + 50]) for s in range(len(words) - 49)]
        gone = {s + k for s, w in enumerate(windows) if first.get(w, i) < i for k in range(50)}
        for window in windows:
            first.setdefault(window, i)
        expected[i] = (len(words), len(gone), b" ".join(w for s, w in enumerate(words) if s not in gone).decode())
    rows = _by_id(repeats.without_repeats(docs))
    assert {i: (r["n_words"], r["n_removed"], r["kept_text"]) for i, r in rows.items()} == expected
    assert repeats.without_repeats(empty).count() == 0


def test_cover_meets_every_shift():
    for shift in range(repeats.PERIOD):
        assert any((c + shift) % repeats.PERIOD in repeats.COVER for c in repeats.COVER)


def test_rules(docs, empty):
    order = rules.order_rules(docs)
    assert sorted(order) == sorted(rules.RULES) == sorted(rules.order_rules(empty))
    rows = _by_id(rules.apply_rules(docs, order))
    assert rows[0]["base_failed"] and rows[0]["n_words"] == 0 and rows[15]["kept"]
    assert {i: r["kept"] for i, r in rows.items()} == {
        i: r["kept"] for i, r in _by_id(rules.apply_rules(docs, order[::-1])).items()
    }


def test_secrets_need_structure(spark):
    # Made-up credentials: a signed token, a DER sequence of a version and two numbers, and fakes.
    header = base64.urlsafe_b64encode(b'{"alg":"HS256","typ":"JWT"}').rstrip(b"=").decode()
    key = base64.b64encode(bytes([0x30, 43, 2, 1, 0, 2, 18, *range(18), 2, 18, *range(18)])).decode()
    texts = [f"é {header}.e30.c2ln", f"x {key} y", "x M" + "A" * 59, "eyJabc.def.ghi", 'é password = "abc123"', "token: abc", None]
    rows = secrets.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {i: [tuple(s) for s in r["secrets"]] for i, r in _by_id(rows).items()}
    assert found == {
        0: [("signed_token", 2, len(texts[0]))], 1: [("der_key", 2, 2 + len(key))],
        2: [], 3: [], 4: [("assign", 2, 20)], 5: [], 6: [],
    }


def test_keys_in_other_notations():
    # A made-up key: a DER sequence of a version and two numbers.
    key = bytes([0x30, 43, 2, 1, 0, 2, 18, *range(18), 2, 18, *range(18)])
    text = base64.b64encode(key)
    for gap in (b"\n", b"\r\n", b"\\n"):
        wrapped = gap.join(text[i : i + 16] for i in range(0, len(text), 16))
        assert secrets.find_secrets(b"Mine:\n" + wrapped + b"\nMore") == [("der_key", 6, 6 + len(wrapped))]
        pem = b"-----BEGIN PRIVATE KEY-----" + gap + wrapped + gap + b"-----END PRIVATE KEY-----"
        assert ("private_key", 1, 1 + len(pem)) in secrets.find_secrets(b'"' + pem + b'"')
    assert ("der_key", 0, 2 * len(key)) in secrets.find_secrets(key.hex().upper().encode())


def test_line_quality_on_held_out_documents(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = line_quality.score_documents(docs, line_quality.train(docs, labels.where(~held)))
    rows = scores.join(labels.where(held), "doc_id").select("score", "quality").collect()
    assert sum((r[0] >= 0.3) == r[1] for r in rows) >= 0.95 * len(rows) > 0


def test_contamination_finds_paraphrases(spark, docs):
    item = "The quick dark fox jumps over many lazy sleeping dogs. It then runs quietly home."
    other = "Seven green boats sailed toward distant northern islands before winter. Nobody returned there."
    changed = item.lower().replace("dark ", "").replace("quietly ", "quite quietly ")
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None)], "item_id long, text string")
    more = docs.select("doc_id", "text").union(
        spark.createDataFrame([(100, f"{LONG} {changed} {LONG}"), (101, "seven boats")], "doc_id long, text string")
    )
    found = decontamination.find_contamination(more, benchmark)
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(100, 1)]


def test_contamination_finds_copies_of_many_items(spark):
    # Made-up words; rare and common ones as in natural text.
    random = np.random.default_rng(0)

    def words(n):
        return [f"v{int(x)}" for x in np.minimum(random.zipf(1.3, n), 20_000)]

    items = [words(int(random.integers(12, 90))) for _ in range(240)]
    texts = []
    for item in items:
        changed = list(item)
        for place in random.choice(len(item) - 5, len(item) // 5, replace=False):
            changed[place] = f"new{place}"
        for copy in (item, changed):
            texts.append(" ".join([*words(150), *copy, *words(150)]))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    # The last five words are the answer of a changed copy and stay.
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert {(d, d // 2) for d in range(len(texts))} - found == set()


def test_contamination_aligns_every_close_place(spark, docs):
    # Made-up text: the item's words in reverse, and far from them a changed copy.
    item = [f"k{i}" for i in range(30)]
    copy = [w if i % 5 else f"x{i}" for i, w in enumerate(item)]
    text = " ".join([*item[::-1], *[LONG] * 40, *copy])
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(100, text)], "doc_id long, text string"))
    assert [r["doc_id"] for r in decontamination.find_contamination(more, benchmark).collect()] == [100]


def test_contamination_reads_all_texts_of_an_item(spark, docs, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 1)
    texts = [" ".join(f"{c}{i}" for i in range(20)) for c in "ab"]
    benchmark = spark.createDataFrame([(1, t) for t in texts], "item_id long, text string")
    more = docs.select("doc_id", "text").union(
        spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string")
    )
    found = decontamination.find_contamination(more, benchmark).collect()
    assert sorted(r["doc_id"] for r in found) == [100, 101]


def test_archive_damage_is_located(spark):
    pages = spark.createDataFrame([(i, f"http://a/{i}", "x" * (i * 37 % 5000)) for i in range(300)], "page_id long, url string, html string")
    records = warc.warc_records(pages, 200)
    # Deliberate damage: one record is gone, another one changed.
    replica = records.where("page_id <> 7").withColumn(
        "record", F.when(F.col("page_id") == 250, F.reverse(F.col("record").cast("string")).cast("binary")).otherwise(F.col("record"))
    )
    damaged = warc.damaged_records(records, replica).join(records, ["file", "offset"])
    assert sorted((r["page_id"], r["status"]) for r in damaged.collect()) == [(7, "missing"), (250, "changed")]
    assert warc.damaged_records(records, records).count() == 0


def test_quotes_link_replies(spark):
    # Made-up messages.
    texts = ["Shall we meet?", "> shall we  MEET?\nYes, at noon.", "> > Shall we meet?\n> Yes, at noon.\nFine.", "> unknown\nHello", None]
    messages = spark.createDataFrame(list(enumerate(texts)), "message_id long, text string")
    rows = quotes.conversations(messages).collect()
    assert [tuple(r) for r in sorted(rows)] == [
        (0, 0, 0, None, "Shall we meet?"), (0, 1, 1, 0, "Yes, at noon."), (0, 2, 2, 1, "Fine."),
        (3, 0, 3, None, "Hello"), (4, 0, 4, None, ""),
    ]


def _parents(spark, texts):
    messages = spark.createDataFrame(list(enumerate(texts)), "message_id long, text string")
    return [r["parent_id"] for r in quotes.link_replies(messages).orderBy("message_id").collect()]


def test_equal_texts_in_several_conversations(spark):
    # Made-up messages: "Yes." answers two questions.
    texts = ["Tea?", "> Tea?\nYes.", "Cake?", "> Cake?\nYes.", "> > Tea?\n> Yes.\nHere.", "> > Cake?\n> Yes.\nSoon.", "> Yes.\nFine."]
    assert _parents(spark, texts) == [None, 0, None, 2, 1, 3, 3]


def test_trimmed_quotes_link_replies(spark):
    # Made-up messages.
    texts = ["Hello all.\n\nThe train leaves\nat nine.\nBring food.", "Hello all.", "> Hello all.\n> The train leaves\n> at nine.\nGood.", "> bring  food.\nSure."]
    assert _parents(spark, texts) == [None, None, 0, 0]
