import base64
import gzip
import hashlib
import os
import time
import urllib.parse
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vulnlake.llm import bpe, html, packing, secrets, simhash, toxicity, warc
from vulnlake.llm.storage import stored
from vulnlake.session import scratch_path

SCHEMA = "doc_id long, text string, source string, line_key string"
ODD_TEXTS = [None, "", " \n\t ", "word", "same text here", "same text here", "naïve 中文 😀 é", "x" * 50_000, "a b " * 20_000]


def documents(spark, texts):
    """Documents with a column that has the name of one used inside."""
    return spark.createDataFrame([(k, text, None, "own") for k, text in enumerate(texts)], SCHEMA)


@pytest.fixture
def odd_documents(spark):
    return documents(spark, ODD_TEXTS).union(spark.createDataFrame([(None, None, None, None), (4, "same text here", None, "own")], SCHEMA))


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_matches_the_tokenizer_and_decodes(spark, odd_documents):
    path = vocabulary("byte_bpe_50k.json")
    extra = documents(spark, ["a<|endoftext|> b", "tabs\t\tand   spaces \n\n x", "don't 123abc ==== \x1c\x85", "unwordliness worded words"])
    rows = bpe.with_decoded_text(bpe.with_token_ids(odd_documents.union(extra), path), path).collect()
    assert len(rows) == len(ODD_TEXTS) + 6
    reference = Tokenizer.from_file(path)
    for row in rows:
        ids = np.frombuffer(row["token_ids"], dtype="<u4").tolist()
        assert ids == reference.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")


def test_packing_places_every_token_once(spark, odd_documents):
    path, capacity = vocabulary("word_bpe_49k.json"), 64
    rows = packing.pack(odd_documents, path, capacity).collect()
    reference, expected = Tokenizer.from_file(path), []
    for row in odd_documents.collect():
        ids = np.array(reference.encode(row["text"] or "", add_special_tokens=False).ids + [0], dtype="<u4")
        expected += [(row["doc_id"], k, k * capacity, len(part), zlib.crc32(part.tobytes()))
                     for k, part in enumerate(ids[s:s + capacity] for s in range(0, len(ids), capacity))]
    order = lambda row: tuple(-1 if value is None else value for value in row)
    assert sorted((tuple(row)[:5] for row in rows), key=order) == sorted(expected, key=order)
    filled = {}
    for row in sorted(rows, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= capacity
    assert len(filled) == -(-sum(row["length"] for row in rows) // capacity)
    assert packing.pack(odd_documents.where("false"), path).count() == 0


def test_plan_uses_every_slot_once():
    counts = {1: 5, 3: 7, 5: 4, 8: 2, 10: 3}
    for length, slots in packing.plan_sequences(counts, 10).items():
        assert [slot[0] for slot in slots] == sorted({slot[0] for slot in slots}) and slots[0][0] == 0
        assert slots[-1][0] < counts[length]


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark, odd_documents):
    long = " ".join(f"w{k * k % 997}" for k in range(400))
    near = [long, long + " end", long.replace("w4 ", "w5 "), long.upper(), "quite another text than these"]
    docs = odd_documents.union(documents(spark, [None] * 20 + near).where("doc_id >= 20"))
    rows = simhash.simhash_groups(docs).collect()
    assert len(rows) == docs.count()
    prints = {row["doc_id"]: brute_fingerprint(row["text"]) for row in docs.collect() if row["doc_id"] is not None}
    component = {doc: doc for doc in prints}
    for _ in prints:
        component = {a: min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
    for row in rows:
        if row["doc_id"] is not None:
            assert row["simhash"] % 2 ** 64 == prints[row["doc_id"]]
            assert row["component_id"] == component[row["doc_id"]]
    kept = [row["doc_id"] for row in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept) == sorted(set(component.values()))


def test_close_pairs_finds_all_at_most_three_bits_apart(spark):
    rng = np.random.default_rng(3)
    prints = [int(value) for value in rng.integers(-2 ** 63, 2 ** 63 - 1, 40)]
    prints += [value ^ sum(1 << int(bit) for bit in rng.choice(63, k % 5, replace=False)) for k, value in enumerate(prints)]
    frame = spark.createDataFrame([(value,) for value in prints], "simhash long")
    for most in range(4):
        found = {frozenset(row) for row in simhash.close_pairs(frame, most).collect()}
        assert found == {frozenset((a, b)) for a in prints for b in prints
                         if a != b and ((a ^ b) % 2 ** 64).bit_count() <= most}


def test_secrets_are_found_through_layers(spark, odd_documents):
    secret = 'token = "04dbebab91ab85687d33eeaa"'  # made up for the test
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    wrapped = [secret, urllib.parse.quote(secret), base64.b64encode(secret.encode()).decode(), packed,
               urllib.parse.quote(urllib.parse.quote(secret)), "".join(f"\\u{ord(char):04x}" for char in secret)]
    for text in wrapped:
        spans = secrets.all_spans(f"é before {text} after")
        assert {kind for _, kind, _ in spans} == {0, 2}
        assert "04db" not in secrets.redact_text(f"before {text} after") and secrets.redact_text(f"before {text} after").endswith("after")
    # The short value uses up its match, as written.
    assert secrets.plain_spans("token=token:abcdefgh") == []
    assert secrets.plain_spans("API_KEY: abcdef AKIA" + "B" * 16) == [(0, 0, 15), (16, 1, 36)]
    rows = secrets.with_secrets(odd_documents.union(documents(spark, wrapped))).collect()
    assert sum(bool(row["spans"]) for row in rows) == len(wrapped)
    assert {row["doc_id"]: row["text"] for row in secrets.redact_secrets(odd_documents).collect()} == {
        row["doc_id"]: row["text"] for row in odd_documents.collect()}


def test_encoded_secrets_are_found_anywhere_in_a_run():
    secret = 'token = "04dbebab91ab85687d33eeaa"'  # made up for the test
    encoded = lambda data: base64.b64encode(data).decode()
    for data in (secret.encode(), f"a\u00a0b {secret}".encode(), f"\x00\x01{secret}\x02".encode(), b"\xff" + secret.encode(),
                 gzip.compress(secret.encode()), *(zlib.compress(secret.encode(), level) for level in (1, 5, 6, 9)), gzip.compress(b"\xff" + secret.encode())):
        for before in ("", "https://h.example/", "https://h.example/a/", "id_", "my-id-", "abc/", "x="):
            for after in ("", " end"):
                text = before + encoded(data) + after
                assert {kind for _, kind, _ in secrets.all_spans(text)} == {0, 2}, text
                assert not secrets.all_spans(secrets.redact_text(text))
    assert secrets.redact_text(f"id_{encoded(secret.encode())} end") == "id_[REDACTED] end"


def test_compressed_data_within_compressed_data_may_exceed_a_window(monkeypatch):
    monkeypatch.setattr(secrets, "WINDOW_CHARS", 1000)
    monkeypatch.setattr(secrets, "OVERLAP_CHARS", 100)
    filler = " ".join(hashlib.md5(bytes([k])).hexdigest()[:20] for k in range(250))
    secret = 'token = "04dbebab91ab85687d33eeaa"'  # made up for the test
    inner = gzip.compress(f"{filler} {secret}".encode())
    assert len(inner) > 2000
    for data in (inner, gzip.compress(inner), zlib.compress(gzip.compress(inner))):
        assert {kind for _, kind, _ in secrets.all_spans(base64.b64encode(data).decode())} == {0, 2}


def edit_distance(a, b):
    row = np.arange(len(b) + 1)
    letters = np.array(list(b))
    for k, letter in enumerate(a, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (letters != letter))
        # A run of insertions costs one each.
        row = np.minimum.accumulate(np.concatenate([[k], best]) - np.arange(len(b) + 1)) + np.arange(len(b) + 1)
    return row[-1]


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}

    before = shuffle_files()
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    until = time.time() + 20
    while shuffle_files() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files() - before
    assert {row["count"] for row in table.collect()} == {142, 143}


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><script>var a="</p><p>no";</script></head><body class="page">
        <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy this now</div>
        <article><header><h1>A &amp; B</h1></header><p>The first   part of the text is here and it is long<br>enough.
        <p>Short.<div class="share"><a href=x>Share</a></div><p>And <a href=y>this</a> is the second part of it, with a link.</p>
        <section id="comments"><p>I like the text and that is all of it to be said.</p></section></article>
        <footer>&copy; all</footer>"""
    text = ("A & B\nThe first part of the text is here and it is long enough.\nShort.\n"
            "And this is the second part of it, with a link.")
    pages = [(1, page), (2, None), (3, ""), (4, "just text"), (5, "<p>open <b"), (6, "<div>" * 3000 + "deep")]
    got = {row["page_id"]: row["text"] for row in html.with_main_text(
        spark.createDataFrame(pages, "page_id long, html string")).collect()}
    assert got == {1: text, 2: "", 3: "", 4: "just text", 5: got[5], 6: "deep"} and got[5].startswith("open")


def test_layout_classes_do_not_drop_the_article():
    text = "This is the text of the page and it is long enough to be kept."
    comment = "I like the text and that is all of it to be said."
    for opening in ('<div class="site has-sidebar"><article>', '<div class="no-sidebar"><p>', '<article class="post no-comments">',
                    '<div class="widget"><main>', '<div id="comments"><article>', '<div class="banner"><div class="menu"><article>'):
        assert html.main_text(f"{opening}{text}") == text
    for dropped in ('<div class="cookie-banner">', '<div id="comments"><article class="comment-body">', '<div class="ad-2">'):
        assert html.main_text(f"<article>{text}</article>{dropped}{comment}") == text
    assert html.main_text(f'<p>{text}</p><div class="cookie-banner">{comment}</div>') == text


def test_archives_return_every_payload(spark):
    magic = "WARC/1.1\r\n"
    record = f"{magic}WARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "http://a/ b", "x" * 120), (2, None, "x" * 120), (3, "u", None), (4, "u", record + "tail"), (5, "u", magic * 2 + "é"),
             (6, "u", "short"), (7, "u", "short"), (8, "u", record), (8, "u", record)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = scratch_path(spark, "test-archive")
    warc.write_pages(frame.repartition(2), path)
    rows = warc.page_records(warc.read_records(spark, path)).collect()
    payloads = {page: (html or "").encode() for page, _, html in pages}
    assert sorted(row["page_id"] for row in rows) == [page for page, _, _ in pages]
    for row in rows:
        payload = payloads[row["page_id"]]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 1) if row["page_id"] == 2 else ("response", None))
        assert row["payload"] is None or bytes(row["payload"]) == payload


def test_toxicity_learns_words_stems_and_misspellings(spark):
    filler = [f"{a}{b}" for a in ("mar", "tol", "bek", "sun", "pir") for b in ("en", "ado", "ily", "ost", "une", "ark")]
    rng = np.random.default_rng(5)
    text = lambda *extra: " ".join(rng.permutation([*rng.choice(filler, 25), *extra]))
    # Two invented insults, one of them a stem with many endings.
    rows = [(k, text("grumblewit", f"zorpi{filler[k % 30]}") if k % 5 == 0 else text(), int(k % 5 == 0)) for k in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    assert "grumblewit" in model.words and any("zorpi".startswith(stem[:4]) for stem in model.stems)
    toxic, clean = model.score(text("grumblewit", "zorpiness")), model.score(text())
    assert toxic > 0.8 and clean < 0.1 and model.score(None) == model.score("") == pytest.approx(clean)
    assert model.score(text("grumblewt")) > 0.3
    assert model.strength('He said "you grumblewit" to me') < model.strength("you grumblewit")
    empty = toxicity.fit(frame.select("doc_id", "text"), frame.select("doc_id", "toxic").where("false"))
    assert empty.score("grumblewit") == empty.score("") < 0.3


def test_digits_and_symbols_may_stand_for_letters_of_a_term():
    model = toxicity.ToxicityModel({"grumblewit": 3.0, "snorfa": 2.0}, {})  # invented insults
    for word in ("grumb1ewit", "grumblew!t", "gru*blewit", "6rumblewit", "grumblewi7", "sn0rfa", "$norfa"):
        weights = [weight for _, weight in model.terms(f"you {word}, you")]
        assert weights == [pytest.approx(0.8 * (2.0 if word.endswith("norfa") or word == "sn0rfa" else 3.0))]
    assert model.terms("a grumblewit2snorfa! b2b") == [("grumblewit", 3.0), ("snorfa", 2.0)]
    assert model.terms("route66 user@host 3rd gr8") == []


def test_articles_in_any_language_come_out_whole():
    # Sentences made up for the test, each after a line that is all link.
    for text in ("Вчера вечером жители города собрались на площади, чтобы обсудить новый проект моста через реку.",
                 "Wczoraj wieczorem mieszkańcy miasta zebrali się na placu, żeby omówić projekt nowego mostu.",
                 "昨天晚上，城里的居民聚集在广场上，讨论在河上修建一座新桥的计划，许多人表示支持。"):
        page = f'<nav><a href="/">Home</a></nav><article><h1>1</h1><p><a href="/a">A. Author</a></p><p>{text}</p></article>'
        assert html.main_text(page) == f"1\nA. Author\n{text}"
        assert html.main_text(f'<div><a href="/">Home</a></div><p>{text}</p>') == text


def test_an_article_keeps_its_tables_code_and_linked_paragraphs():
    page = ('<article><p><a href="s">Source</a></p><table><tr><td>1<td><a href="x">two</a></table><pre>x = 1</pre><p><a href="y">All of it</a></p>'
            '<ul><li><a href="/1">Home</a><li><a href="/2">News</a></ul><div><a>One</a> <a>Two</a> <a>Three</a></div><p>End.</p></article>')
    assert html.main_text(page) == "Source\n1\ntwo\nx = 1\nAll of it\nEnd."
    # Words in the value of an attribute say nothing, and quotes count in values only.
    assert html.main_text('<article><p title="a hidden place > here">Text</p><p class=x">More</p></article>') == "Text\nMore"


@pytest.mark.parametrize("part", ["<p ", "</q>", "<p a=\">\" ", "<a b=' x=\" ", "<div class=ad><article>x", "<script></script ", "<!", "<b><div><i></b>", "<ul><li>"])
def test_broken_markup_takes_time_in_proportion(part):
    began = time.process_time()
    html.main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - began < 10


def test_secrets_beside_invalid_bytes_are_found():
    secret = 'token = "04dbebab91ab85687d33eeaa"'  # made up for the test
    escaped = "".join(f"%{byte:02x}" for byte in secret.encode())
    coded = "".join(f"\\u{ord(char):04x}" for char in secret)
    for run, width in ((f"%ff%c3{escaped}%e4%b8", 3), (f"\\ud800{coded}\\ude00\\ud83d", 6)):
        start = 2 * 3 if width == 3 else 6
        assert secrets.all_spans(f"é {run}")[0] == (2 + start, 0, 2 + start + width * (len(secret) - 1))


def test_secrets_longer_than_a_window_are_found(monkeypatch):
    monkeypatch.setattr(secrets, "WINDOW_CHARS", 300)
    monkeypatch.setattr(secrets, "OVERLAP_CHARS", 100)
    for before in range(0, 900, 7):
        text = "- " * before + "password=" + "Z" * 700 + " -" * 200  # made up for the test
        packed = base64.b64encode(zlib.compress(text.encode())).decode()
        assert (0, 0, len(packed)) in secrets.all_spans(packed)
