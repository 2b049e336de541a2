"""Each corpus operator against a plain statement of its result, on small rows with odd cases.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from unistats.llm import archive, bpe, html_text, mixing, order_minhash, personal_data, simhash, token_files, top_k, toxicity

DOCS = "doc_id long, text string, source string, fingerprint string, row_no string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()


def documents(spark, texts):
    """Documents with sources in turn, a null one among them, and columns named as operators name theirs."""
    rows = [(i, text, [None, "a", "b"][i % 3], "own", "own") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


ODD = [None, "", "  ", "one", "Don't  stop\n now ", "İ ΑΣ ß é 12 345,6!! <|endoftext|>x", prose(1, 3000), "same", "same"]


def tokenizer(name):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
    if not os.path.isfile(path):
        pytest.skip("TOKENIZER_DIR does not name a folder with tokenizer files")
    library = Tokenizer.from_file(path)
    library.no_padding()
    library.no_truncation()
    return path, library


def test_archive_round_trip(spark, scratch):
    long = "<p>" + "x" * 200
    pages = [(3, "http://a/", long), (1, "http://b/\r\nX: y", long), (1, None, long), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", long)]
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/a")
    rows = archive.read_archive(spark, f"{scratch}/a").collect()
    assert all(r.verified for r in rows)
    assert sorted((r.page_id or 0, bytes(r.payload).decode()) for r in rows) == sorted((p or 0, h or "") for p, _, h in pages)
    of_long = [(r.record_type, r.refers_to) for r in rows if r.payload_bytes > 100]
    assert sorted(of_long, key=str) == [("response", None)] + [("revisit", 1)] * 3
    assert {r.record_type for r in rows if r.payload_bytes < 100} == {"response"}
    assert spark.read.parquet(f"{scratch}/a/payloads").count() == 3
    texts = archive.record_text(archive.read_archive(spark, f"{scratch}/a")).collect()
    assert all(bytes(t.record).startswith(b"WARC/1.1\r\n") and bytes(t.record).endswith(b"\r\n\r\n") for t in texts)


def test_headers_within_an_address_do_not_mislead_the_archive(spark, scratch):
    # Addresses made up to look like header lines.
    urls = ["http://a/?WARC-Payload-Digest: sha256:00ff", "http://b/\r\nWARC-Payload-Digest: sha256:" + "0" * 64, "\u2028WARC-Payload-Digest: sha256:0"]
    pages = [(i, url, "page " * 40) for i, url in enumerate(urls)]
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/a")
    records = archive.read_archive(spark, f"{scratch}/a")
    rows = {r.page_id: r for r in records.collect()}
    assert all(r.verified and r.payload_bytes == 200 for r in rows.values())
    fields = {i: dict(line.split(": ", 1) for line in r.header.split("\r\n")[1:-1]) for i, r in rows.items()}
    wanted = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length", "Content-Type", "WARC-Payload-Digest", "WARC-Target-URI"}
    assert set(fields[0]) == wanted
    assert all(set(fields[i]) == wanted | {"WARC-Profile", "WARC-Refers-To"} for i in (1, 2))
    assert fields[1]["WARC-Refers-To"] == fields[0]["WARC-Record-ID"] != fields[1]["WARC-Record-ID"]


def test_prefix_encoding_equals_the_library(spark):
    path, library = tokenizer("word_bpe_49k.json")
    for row in bpe.encode_decode(documents(spark, ODD), path).collect():
        ids = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, np.uint32).tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, scratch):
    path, library = tokenizer("byte_bpe_50k.json")
    token_files.write_token_files(documents(spark, ODD).repartition(4), f"{scratch}/t", path, end_id=2)
    at = 0
    for row in token_files.read_token_files(spark, f"{scratch}/t").orderBy("doc_id").collect():
        ids = [*library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, np.uint32).tolist()) == (at, ids)
        at += len(ids)


def test_token_blocks_decode_alone_and_notice_damage():
    ids = np.random.default_rng(1).zipf(1.3, 200_000).clip(0, 50_000).astype(np.uint32)
    coded = token_files.encode_ids(ids)
    block = token_files.LANES * token_files.BLOCK_STEPS
    assert (token_files.decode_ids(coded, 1, 2) == ids[block : 2 * block]).all()
    coded["block_crcs"][0] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        token_files.decode_ids(coded)


def test_page_text_follows_the_host(spark):
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><div class='{0}'><h1>Head</h1><p>Fish &amp; <b>chi</b>ps{1}<p>End"
        "<div class='comments'>I disagree with all of this</div></div><aside>More</aside><footer>(c)</footer></body></html>"
    )
    pages = [(1, "http://h/1", page.format("story12", " and more" * 30)), (2, "http://h/2", page.format("story7", "")), (3, None, None), (4, "x", ""), (5, "http://i/", "<div>cut <b")]
    found = {r.page_id: r.text for r in html_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: "Head Fish & chips" + " and more" * 30 + " End", 2: "Head Fish & chips End", 3: "", 4: "", 5: "cut"}


def test_custom_elements_are_not_skipped():
    page = "<div>One <svg-icon name='a'></svg-icon>two <select-menu>three</select-menu> <title:x>four <select><option>no</select>five</div>"
    assert html_text.main_text(page, None) == "One two three four five"


def test_only_block_elements_part_words():
    page = "<div><p>re<ins>for</ins>med H<big>2</big>O <label>o</label>ne<img src='x'>two<x-y>3</x-y><p>a<br>b<table><tr><td>c<td>d</table></div>"
    assert html_text.main_text(page, None) == "reformed H2O onetwo3 a b c d"


def test_marked_paragraphs_and_items_are_left_out():
    text = "The mill by the river grinds again"
    page = (
        f"<article><p>{text}<p class='advert'>Buy now<p>and again</p><ul><li class='share'>Send<ul><li>by mail</ul> on<li>one</li>"
        "<li>two<div>three</li><li class='share'><p>Post</p> it</li></ul><h2 class='related'>More</h2>last</article>"
    )
    assert html_text.main_text(page, None) == f"{text} and again one two three last"


def test_random_pages_give_back_their_article():
    """Pages put together from blocks of an article and from parts that do not belong to it."""
    rng = random.Random(11)
    wrappers = ["<article>{}</article>", "<main><section>{}</section></main>", "<div class='c'><div class='story x1'>{}</div></div>"]
    blocks = ["<p>{}</p>", "<p>{}", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<div>{}</div>", "<blockquote><p>{}</p></blockquote>"]
    others = [
        "<nav><ul><li><a href='/'>{}</a></li></ul></nav>", "<aside>{}</aside>", "<footer><p>{}</p></footer>", "<script>var x = '{}';</script>",
        "<div class='cookie-banner'><p>{}</p></div>", "<form><label>{}</label></form>", "<!-- {} -->", "<div id='comments'><p>{}</p></div>",
    ]
    for _ in range(300):
        texts = [prose(rng.random(), rng.randrange(8, 30)) for _ in range(rng.randrange(2, 8))]
        inside = "".join(rng.choice(blocks).format(text.replace(" ", rng.choice([" ", "\n  ", "&#32;"]))) for text in texts)
        around = [rng.choice(others).format(prose(rng.random(), 5)) for _ in range(4)]
        page = "<html><body>" + "".join(around[:2]) + rng.choice(wrappers).format(inside) + "".join(around[2:]) + "</body></html>"
        assert html_text.main_text(page, None) == " ".join(texts), page


@pytest.mark.parametrize(
    "page",
    [
        "<html class='has-menu'><body class='post no-sidebar'><article>{0}</article></body></html>",
        "<body><div id='wrapper' class='has-banner'><div class='with-header'><p>{0}</div></div><div class='cookies'>{1}</div></body>",
        "<body><form id='page'><div class='comments-open'><h1>{0}</h1><div class='comments'>{1}</div></div></form><nav>{1}</nav></body>",
        "<body><div class='story'><h1>{0}</h1></div><div class='comments'><div class='comment'>{1}</div></div></body>",
        "<body><article>{0}</article><div class='sidebar'>{1}</div></body>",
    ],
)
def test_marked_page_wrappers_keep_their_text(page):
    text = "The mill by the river grinds again"
    assert html_text.main_text(page.format(text, "Something else " * 20), None) == text


@pytest.mark.parametrize(
    "page",
    [
        "<div class='post'><h1>Head</h1><div class='lead'>Lead</div><div><div class='entry'>{0}</div></div></div>",
        "<h1>Head</h1><p>Lead<ul><li>{0}</ul>",
    ],
)
def test_heading_and_lead_stay_with_the_longest_part(spark, page):
    text = "The mill by the river grinds again " * 9
    links = "<div class='more'><a href='/1'>Another story</a> <a href='/2'>And one more</a></div>"
    whole = f"<body><div>{page.format(text)}</div>{links}</body>"
    pages = spark.createDataFrame([(i, f"http://h/{i}", whole) for i in range(3)], "page_id long, url string, html string")
    assert {r.text for r in html_text.extract_pages(pages).collect()} == {f"Head Lead {text}".strip()}
    assert html_text.main_text(page.format(text), None) == f"Head Lead {text}".strip()


def test_toxicity_on_texts_not_learnt_from(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(WORDS, k=30) + (["grumbold"] if i % 5 == 0 else [])) for i in range(400)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(300, None), (None, 1)], "doc_id long, toxic int")
    scorer = toxicity.train(docs, labels)
    scores = [r[0] for r in docs.orderBy("doc_id").select(toxicity.score_column(scorer, F.col("text"))).collect()]
    assert [s >= 0.5 for s in scores[300:400]] == [i % 5 == 0 for i in range(300, 400)]
    assert max(scores[400:]) < 0.5
    assert toxicity.train(docs, labels.where("false")).score("grumbold") < 0.5


def test_personal_data_spans_and_masks(spark):
    text = "é mail a.b@c.org, ip 10.0.0.1 or 10.0.0.999, card 4111 1111 1111 1111, call +1 (555) 010-9999; IBAN: DE12345678 ftp://joe:pw@h/"
    docs = documents(spark, [text, None, "", "a@b@c.de 4111 1111 1111 1112"])
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert [(kind, text[a:b]) for kind, a, b in found[0]] == [
        ("email", "a.b@c.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"), ("account", "DE12345678"), ("login", "joe:pw"),
    ]
    assert (found[1], found[2], found[3]) == ([], [], [("email", 2, 8)])
    assert personal_data.masked("to a@b.cd now") == "to <email> now"


def plain_spans(text):
    """Emails, ips, cards and phones by one plain pattern each."""
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
    for kind, pattern, least, most in (("card", r"[0-9]([\x20-]?[0-9])+", 12, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or personal_data.passes_luhn(digits)):
                found.append((kind, m))
    return sorted(((kind, *m.span()) for kind, m in found), key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def test_base_spans_equal_plain_patterns_on_random_texts():
    rng = random.Random(12)
    parts = ["@", ".", "-", " ", "+", "(", ")", "a", "Z", "é", "_", "1.2.3.4", "10.", "255", "4111 1111 1111 1111", "0", "7", "49", "b@c.de", "IBAN ", "://", "\n"]
    for _ in range(30_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 25)))
        assert [s for s in personal_data.personal_spans(text) if s[0] in personal_data.BASE_KINDS] == plain_spans(text), text


@pytest.mark.parametrize("cue", ["IBAN ", "@", "://", "+1 ", "1", "4111 ", "1.2.", "account no. ", "a@b.", "://u:", ""])
@pytest.mark.parametrize("filling", ["", "A1", "A1 ", "IBAN ", "IBAN", "9", "9 ", "1.", "a", "a@", ":", "( ", "+1", "-", "é"])
def test_long_hostile_texts_take_linear_time(cue, filling):
    started = time.process_time()
    personal_data.masked(cue + filling * (300_000 // max(1, len(filling))) + "x")
    personal_data.masked((cue + filling) * (300_000 // max(1, len(cue + filling))) + "x")
    assert time.process_time() - started < 10


def test_account_numbers_end_with_their_last_group():
    cases = {"IBAN DE12 3456x": None, "IBAN DE12345 6789x": "DE12345", "acct no. 12-34-56": "12-34-56", "IBAN IBAN 12345 6": "IBAN 12345", "ssn 1 IBAN 123456": "123456"}
    for text, want in cases.items():
        found = [text[a:b] for kind, a, b in personal_data.personal_spans(text) if kind == "account"]
        assert found == ([want] if want else []), text


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(-40, 40, (300, 5)) / 64
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(300, values[7].tolist()), (301, None), (302, [float("nan")] * 5), (303, [None] * 5), (304, [1.0])]
    vectors = top_k.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).repartition(3)
    got = {(r.query_id, r.rank, r.vec_id, r.score) for r in top_k.top_k_products(vectors, vectors.where("vec_id % 10 = 0"), 4).collect()}
    whole = np.floor(1024 * np.vstack([values, values[7]])).astype(int)
    want = set()
    for query in range(0, 301, 10):
        ranked = sorted((-int(whole[query] @ v), i) for i, v in enumerate(whole) if i != query)
        want |= {(query, n + 1, i, -score) for n, (score, i) in enumerate(ranked[:4])}
    assert got == want


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(4)
    docs = documents(spark, [None, ""] + ["w " * rng.randrange(1, 60) for _ in range(700)])
    rows = mixing.document_shares(docs).collect()
    assert len(rows) == 702
    total, taken = sum(r.size for r in rows), {}
    for r in rows:
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        taken.setdefault(r.source, [r.target, r.source_size, 0])[2] += r.taken
    assert all(abs(words - target) < 60 for target, _, words in taken.values())
    # Source a has weight 5, b 2 and the null one 1; none reaches three times its size.
    assert taken["a"][0] == pytest.approx(total * 5 / 8) and taken[None][0] == pytest.approx(total / 8)
    again = mixing.document_shares(docs.repartition(5)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in rows}
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_fingerprints_follow_edits(spark):
    texts = [prose(i, 400) for i in range(12)] + ["", None, "one two", "one two"]
    rows = {r.doc_id: r for r in order_minhash.edited_fingerprints(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        cut = len(text) // 3
        assert rows[i].edited == text[: len(text) - cut] + following[:cut]
    assert rows[14].fingerprint == rows[15].fingerprint and rows[15].near_next == 1
    assert min(rows[i].near_edited for i in range(1, 12)) > 0.05
    assert max(rows[i].near_next for i in range(1, 12)) < 0.05


def test_fingerprints_of_short_texts_keep_the_order(spark):
    words = [prose(20 + i, 30).split() for i in range(20)]
    pairs = spark.createDataFrame([(" ".join(w), " ".join(w[15:] + w[:15])) for w in words], "text string, swapped string")
    prints = order_minhash.with_fingerprint(order_minhash.with_fingerprint(pairs, "text", "one"), "swapped", "other")
    alike = [r[0] for r in prints.select(order_minhash.likeness(F.col("one"), F.col("other"))).collect()]
    # All word pairs but one are in both texts; what differs is their order.
    assert sum(alike) / len(alike) < 0.45


def test_near_pairs_equal_brute_force_on_fingerprints(spark):
    rng = random.Random(6)
    values = {rng.getrandbits(64) for _ in range(40)} | {0, (1 << 64) - 1}
    for value in list(values):
        for _ in range(4):
            value ^= sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 4))})
            values.add(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    got = {tuple(r) for r in simhash.near_pairs(prints, 4).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4}


def test_keys_of_fingerprints_are_not_broadcast(spark):
    prints = spark.range(100).select(F.xxhash64("id").alias("fingerprint")).distinct()
    assert "Broadcast" not in simhash.near_pairs(prints, 4)._jdf.queryExecution().executedPlan().toString()


def test_one_document_of_each_group_stays(spark):
    text = prose(8, 600)
    docs = documents(spark, [None, "", text, text.upper(), text + " end", prose(9, 50)])
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups == {0: 0, 1: 0, 2: 2, 3: 2, 4: 2, 5: 5}
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 5]


def test_no_documents(spark):
    none = documents(spark, ["x"]).where("false")
    assert mixing.document_shares(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert order_minhash.edited_fingerprints(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0


def test_fingerprint_counts_shingle_bits():
    assert simhash.text_fingerprint("A b") == simhash.text_fingerprint("a  B\n") != 0
    assert simhash.text_fingerprint(" \t") == 0
