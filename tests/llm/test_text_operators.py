"""Corpus operators on small made-up rows, compared with plain single-machine versions."""

from __future__ import annotations

import base64
import hashlib
import json
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reviewrank.llm import bpe, decontaminate, html_text, jobs, language_id, line_dedup, quality, secret_scan, simhash, suffix_dedup

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, count int, node int"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages, null, empty, blank and very long ones."""
    rng = random.Random(5)
    out: dict[int, str | None] = {i: " ".join(words(rng, rng.randint(1, 120))) for i in range(40)}
    shared = " ".join(words(rng, 40))
    for i in range(0, 40, 4):
        out[i] = f"{out[i]}\n{shared}\nx {i}"
    long = " ".join(words(rng, 9000))
    out |= {40: None, 41: "", 42: " \n\t ", 43: out[3], 44: out[3], 45: long, 46: long + " end", 47: "a" * 700, 48: "é ß 日本 " * 30}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, None, None, "x", 1, 2) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def components(nodes, linked) -> dict[int, int]:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_simhash_matches_brute_force(docs, texts, nothing):
    def fingerprint(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    expected = components(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    rows = simhash.simhash_near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in rows} == {i: (prints[i], expected[i]) for i in texts}
    kept = simhash.keep_representatives(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(expected.values())
    assert simhash.simhash_near_duplicates(nothing).count() == 0
    nameless = docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("bigint"))
    assert simhash.keep_representatives(docs.unionByName(nameless)).where("doc_id is null").count() == 1


def test_fingerprint_links_are_complete(spark):
    rng = random.Random(1)
    bits = [rng.getrandbits(64) for _ in range(30)]
    bits += [b ^ sum(1 << k for k in rng.sample(range(64), d)) for b in bits for d in (1, 4, 5)]
    signed = [b - 2**64 if b >> 63 else b for b in bits]
    frame = spark.createDataFrame(list(enumerate(signed)), "doc_id bigint, bits bigint")
    expected = components(range(len(bits)), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 4)
    found = {r.bits: r.component_id for r in simhash.link_fingerprints(frame).collect()}
    assert found == {signed[i]: c for i, c in expected.items()}


def test_substring_removal_matches_brute_force(docs, texts, nothing):
    seen: set[bytes] = set()
    expected = {}
    for key in sorted(texts):
        raw = (texts[key] or "").encode()
        strings = [raw[i : i + 50] for i in range(len(raw) - 49)]
        removed = {j for i, s in enumerate(strings) if s in seen for j in range(i, i + 50)}
        seen.update(strings)
        spans = sum(j - 1 not in removed for j in removed)
        expected[key] = (len(raw), len(removed), spans, bytes(b for j, b in enumerate(raw) if j not in removed))
    # Without crowded anchors, with some, and with nothing else.
    for crowd in (suffix_dedup.CROWD, 2, 0):
        rows = suffix_dedup.dedup_substrings(docs, crowd=crowd).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == expected
    assert suffix_dedup.dedup_substrings(nothing).count() == 0


def test_line_runs(spark, nothing):
    rows = [(1, "a\nb\nc"), (2, "x\na\nb\ny"), (3, "a\nb\nc"), (4, None), (5, ""), (6, "p\np\np"), (7, "a\nz"), (None, "a\nb")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("n_lines", F.lit("clash"))
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_dedup.dedup_lines(frame, 2).collect()}
    assert found == {
        1: ("a\nb\nc", 3, 0), 2: ("x\ny", 4, 2), 3: ("", 3, 3), 4: (None, 0, 0), 5: ("", 1, 0),
        6: ("p", 3, 2), 7: ("a\nz", 2, 0), None: ("a\nb", 2, 0),
    }
    assert line_dedup.dedup_lines(nothing).count() == 0


def test_short_line_runs_stay(spark):
    passage = "this passage of two lines\n\nhas more than ten words in it"
    texts = ["if x {\n}\n\n\ny", "while z {\n}\n\n\nw", f"Summary\n\n1\n{passage}", f"Summary\n\n2\n{passage}\n3"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = jobs.drop_repeated_lines(spark, frame.withColumn("n_chars", F.length("text")), "").orderBy("doc_id").collect()
    assert [r.text for r in found] == [*texts[:3], "Summary\n\n2\n3"]


@pytest.mark.parametrize("min_words", [1, 10])
def test_line_runs_match_a_search_over_all_runs(spark, min_words):
    rng = random.Random(min_words)
    heading = ["Early life", "Career", "Later years", "Works", "See also", "", "}", " ".join(words(rng, 60))]
    texts = ["\n".join(heading[k : k + 2]) for k in range(4)] + ["\n".join(heading[:5])]
    texts += ["\n".join(rng.choice(heading) if rng.random() < 0.95 else f"{i} {k}" for k in range(rng.randint(1, 25))) for i in range(50)]
    seen: set[tuple[str, ...]] = set()
    expected = {}
    for i, text in enumerate(texts):
        own, drop = text.split("\n"), set()
        for a in range(len(own)):
            for run in (tuple(own[a:b]) for b in range(a + 1, len(own) + 1)):
                n = len(re.findall(r"\w+", " ".join(run)))
                if n >= 50 or (len(run) > 1 and n >= min_words):
                    drop |= set(range(a, a + len(run))) if run in seen else set()
                    seen.add(run)
        expected[i] = "\n".join(line for k, line in enumerate(own) if k not in drop)
    frame = spark.createDataFrame([*enumerate(texts), (7, texts[7])], "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in line_dedup.dedup_lines(frame, min_words=min_words).collect()} == expected
    if min_words == 10:
        assert expected[4] == texts[4]


def test_long_lines_are_runs_of_their_own(spark):
    rng = random.Random(8)
    lines = [" ".join(words(rng, n)) for n in (1, 3, 49, 50, 51, 200)]
    rows = [(i, "\n".join(rng.choice(lines) if rng.random() < 0.4 else f"{i} {k}" for k in range(rng.randint(1, 9)))) for i in range(60)]
    seen: set[tuple[str, ...]] = set()
    expected = {}
    for i, text in rows:
        own, drop = text.split("\n"), set()
        for k in range(len(own)):
            for run in (own[k : k + 2], own[k : k + 1]):
                if len(run) == 2 or len(run[0].split()) >= 50:
                    drop |= set(range(k, k + len(run))) if tuple(run) in seen else set()
                    seen.add(tuple(run))
        expected[i] = "\n".join(line for k, line in enumerate(own) if k not in drop)
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in line_dedup.dedup_lines(frame).collect()} == expected


def test_bpe_equals_the_library_and_round_trips(docs, texts, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    path = bpe.vocabulary_path()
    reference = tokenizers.Tokenizer.from_file(path)
    coder = bpe.ByteBpe(path)
    parts = ["a", "the", " ", "  ", "\n", "\x1c", "\x85", "\xa0", "é", "日本", "'s", "'S", "1", "½", "!", "<|endoftext|>", "😀", "×"]
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        ids = coder.encode(text)
        assert ids == reference.encode(text, add_special_tokens=False).ids and coder.decode(ids) == text
    encoded = bpe.encode_documents(docs, path)
    assert {r.doc_id: r.text for r in bpe.decode_documents(encoded, path).collect()} == {i: t or "" for i, t in texts.items()}
    digest = {r.doc_id: r for r in bpe.round_trip_digests(docs, path).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for i, t in texts.items():
        ids = reference.encode(t or "", add_special_tokens=False).ids
        assert digest[i][1:] == (len(ids), sha(",".join(map(str, ids))), sha(t or ""))
    assert bpe.encode_documents(nothing, path).count() == 0


def test_benchmark_items_with_new_parameters(spark, nothing):
    # The questions and documents are made up for this test.
    question = "A train leaves at 9 with 120 people and Alice pays 9 dollars for every seat that it has. How many seats are left?"
    other = question.replace("120", "77").replace("9", "14").replace("Alice", "Robert").replace("dollars", "euros")
    uneven = question.replace("at 9", "at 14")
    texts = {1: f"So it goes. {question} And on.", 2: f"Once more: {other} The end.", 3: uneven, 4: "nothing of this kind", 5: None, 6: "", 7: other + " word" * 30000}
    benchmark = spark.createDataFrame([(10, question), (11, None), (12, ""), (None, "x")], "item_id bigint, text string")
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in decontaminate.find_benchmark_items(frame, benchmark).collect()}
    assert found == {(1, 10): False, (2, 10): True, (7, 10): True}
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(frame, benchmark).collect()) == [3, 4, 5, 6]
    assert decontaminate.contaminated_documents(nothing, benchmark).count() == 0
    assert decontaminate.contaminated_documents(frame, benchmark.limit(0)).count() == 0


def test_benchmark_items_with_equal_numbers_other_names_and_one_edit(spark):
    # The questions and documents are made up for this test.
    apples = "Tom has 3 apples. Ann has 5 apples. How many apples do Tom and Ann have together?"
    passage = "In 1990 the town had 12 mills, " + " ".join(words(random.Random(6), 60)) + " and by 1990 all of them were closed."
    texts = {
        1: apples.replace("3", "4").replace("5", "4"),
        2: apples.replace("Tom", "Lea").replace("Ann", "Bob").replace("3", "8"),
        3: passage.replace("by 1990", "by 1995"),
        4: "Where is the old capital of France?",
    }
    items = [(10, apples), (11, passage), (12, "What is the old capital of France?")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(frame, benchmark).collect()}
    assert found == {(1, 10), (2, 10), (3, 11)}


def test_benchmark_items_in_other_words_for_numbers_and_names(spark):
    # All questions and documents are made up for this test.
    pairs = {
        "Tom picks three apples and then eats two of them at home.": "Tom picks seven apples and then eats five of them at home.",
        "The crate weighs 20kg and holds 40 cans of beans in it.": "The crate weighs 55kg and holds 90 cans of beans in it.",
        "Last year Maria McDonald sold more cars than anyone else did.": "Last year Maria Jones sold more cars than anyone else did.",
        "Capital of France?": "They asked: capital of France? Nobody in the room knew it.",
        " ".join(map(str, range(100, 130))): "So " + " ".join(map(str, range(100, 130))) + " it is",
    }
    benchmark = spark.createDataFrame([*enumerate(pairs), (90, "Yes")], "item_id bigint, text string")
    texts = [*enumerate(pairs.values()), (50, " ".join(map(str, range(1000, 21000)))), (51, "Yes, the capital of Spain is a city that many people know.")]
    frame = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(frame, benchmark).collect()}
    assert found == {(i, i) for i in range(5)}
    numbers = frame.where("doc_id = 50").select(F.col("doc_id").alias("item_id"), "text")
    assert decontaminate.template_windows(numbers, "item_id", 5).where("not exact").count() == 0


def test_page_text(spark):
    page = "<nav>menu</nav><article><h1>T &amp; x</h1><p><b>f</b>oo<br>bar<div class='comments'>c</div><aside>z</aside> end</article><footer>f</footer>"
    menu = "home news sport culture politics weather travel contact us"
    rows = [(1, "http://h/1", page), (2, None, None), (3, "http://h/3", "")]
    own = {4: "first page", 5: "a second one", 6: "third", 7: "and the last of them"}
    rows += [(i, f"http://h/{i}", f"<div>{menu}</div><p>{text}</p>") for i, text in own.items()]
    rows.append((8, "http://other/8", f"<div>{menu}</div>"))
    frame = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("text", F.lit("clash"))
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_main_text(frame).collect()}
    assert found[1] == ("T & x foo bar end", 17) and found[2] == found[3] == ("", 0)
    assert {i: found[i][0] for i in own} == own
    assert found[8][0] == menu
    assert html_text.extract_main_text(frame.limit(0)).count() == 0


def test_page_text_in_frames_with_telling_names():
    text = lambda page: " ".join(block for block, _ in html_text.page_blocks(page))
    article = "<article><p>one</p><section id='discussion'><p>two</p></section><div id='comments'>c</div></article>"
    assert text(f"<body class='right-sidebar'><div class='sidebar'>s</div>{article}</body>") == "one two"
    assert text("<main class='content no-sidebar'><p>one</p><div class='ad'>a</div></main>") == "one"
    assert text(f"<form id='form'><div class='page with-comments'>{article}</div></form>") == "one two"
    assert text(f"<div class='widget'>{article}</div><div class='comments'><article>c</article></div>") == "one two"
    assert text("<p>one</p><div class='comments'><article>c</article></div><aside><article>a</article></aside>") == "one"
    assert text("<article class='post notice'>one</article><article class='comment'>c</article><article>two</article>") == "one two"


def test_parts_of_an_article_with_joined_names():
    text = lambda page: " ".join(block for block, _ in html_text.page_blocks(page))
    parts = "<div class='cookie-bar'>c</div><div class='ad_box'>a</div><div class='user-comments'>u</div>"
    assert text(f"<article class='with-comments'><p>one</p>{parts}<p class='ad-hoc'>two</p></article>") == "one two"


def test_notices_that_pages_of_a_host_share(spark):
    notice = "we have changed our terms of use please read them before you go on"
    story = lambda i: f"story{i} of place{i} began with people{i} today"
    page = lambda i: f"<p>{story(i)} and it went on in year{i} as told</p><div>{notice}</div><div>{story(i)}</div>"
    rows = [(i, f"http://h/{i}", f"<article>{page(i)}</article>" if i % 2 else page(i)) for i in range(6)]
    shared = "an article that several pages of this host hold as a whole and with every single word of it"
    rows += [(i, f"http://h/{i}", f"<div>{shared}</div>") for i in (10, 11, 12, 13)]
    rows.append((14, "http://other/1", f"<div>{notice}</div>"))
    frame = spark.createDataFrame([*rows, rows[0]], "page_id bigint, url string, html string")
    found = html_text.extract_main_text(frame).collect()
    assert len(found) == len(rows) + 1
    expected = {i: f"{story(i)} and it went on in year{i} as told {story(i)}" for i in range(6)}
    assert {r.page_id: r.text for r in found} == expected | {i: shared for i in (10, 11, 12, 13)} | {14: notice}


def test_short_wrapped_and_escaped_keys():
    # All keys here are made up for this test.
    encoded = lambda raw: base64.b64encode(raw).decode()
    spans = lambda text: [text[a:b] for a, b, k in secret_scan.find_secrets(text) if k == "key"]
    ed25519 = encoded(bytes.fromhex("302e020100300506032b657004220420") + b"k" * 32)
    sec1 = encoded(b"\x30\x77\x02\x01\x01\x04\x20" + b"k" * 32 + b"\xa0\x0a" + b"o" * 10 + b"\xa1\x44" + b"p" * 68)
    openssh = encoded(b"openssh-key-v1\0" + b"\0\0\0\x04none" * 2 + b"\0\0\0\0\0\0\0\x01" + b"\0\0\0\x33" + b"p" * 51 + b"\0\0\0\x89" + b"k" * 137)
    wrapped = lambda key, end: end.join(key[i : i + 64] for i in range(0, len(key), 64))
    for key in (ed25519, sec1, openssh, wrapped(sec1, "\n"), wrapped(openssh, "\r\n")):
        assert spans(f"see {key} end") == [key]
    for key in (ed25519, sec1, openssh):
        assert spans(f"{wrapped(key, chr(10))}\nend\nof it") == [wrapped(key, "\n")]
    assert spans(base64.b64decode(ed25519).hex()) == [base64.b64decode(ed25519).hex()]
    pem = f"-----BEGIN PRIVATE KEY-----\\n{wrapped(sec1, chr(92) + 'n')}\\n-----END PRIVATE KEY-----"
    assert spans(json.dumps({"private_key": pem.replace("\\n", "\n")})) == [pem]
    signature = encoded(b"\x30\x44" + (b"\x02\x20" + b"s" * 32) * 2)
    assert spans(f"signed {signature}") == []


def test_public_data_is_no_secret():
    # All keys, certificates and tokens here are made up for this test.
    encoded = lambda raw: base64.b64encode(raw).decode()
    element = lambda tag, raw: bytes([tag, 0x82]) + len(raw).to_bytes(2, "big") + raw
    algorithm, number = element(0x30, b"\x06\x03\x2a\x03\x04"), element(0x02, b"n" * 128)
    spans = lambda text: [(k, text[a:b]) for a, b, k in secret_scan.find_secrets(text) if k in ("key", "jwt")]
    certificate = element(0x30, element(0x30, number * 2) + algorithm + element(0x03, b"\0" + b"s" * 64))
    public = element(0x30, algorithm + element(0x03, b"\0" + b"p" * 140))
    public_rsa = element(0x30, number + b"\x02\x03\x01\x00\x01")
    for raw in (certificate, public, public_rsa):
        assert spans(f"see {encoded(raw)} end") == [] == spans(f"see {raw.hex()} end")
    version = b"\x02\x01\x00"
    for raw in (element(0x30, version + number * 8), element(0x30, version + algorithm + element(0x04, b"k" * 99)), element(0x30, algorithm + element(0x04, b"e" * 99))):
        assert spans(f"see {encoded(raw)} end") == [("key", encoded(raw))]
    head = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF\n\n"
    pem = f"-----BEGIN RSA PRIVATE KEY-----\n{head}{encoded(b'c' * 64)}\n-----END RSA PRIVATE KEY-----"
    assert spans(pem) == [("key", pem)] and spans(pem.replace(encoded(b"c" * 64), encoded(b"c" * 63))) == []
    for header in ('{"alg":"HS256"}', '{ "alg": "HS256" }', '{\n "alg":"HS256"}'):
        token = ".".join(encoded(part).rstrip("=") for part in (header.encode(), b'{"a":1}', b"signature"))
        assert spans(f"x {token} y") == [("jwt", token)]


def test_secrets(docs, texts, nothing):
    # All credentials here are made up for this test.
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256", "typ": "JWT"}).encode()).decode().rstrip("=")
    der = b"\x02\x01\x00\x04\x81\xfe" + b"k" * 254
    key = base64.b64encode(b"\x30\x82" + len(der).to_bytes(2, "big") + der).decode()
    kinds = lambda text: [(k, text[a:b]) for a, b, k in secret_scan.find_secrets(text)]
    assert kinds("Password: 'hunter2222' x") == [("assign", "Password: 'hunter2222")]
    assert kinds("secret:token:abcdefghijk token=short") == []
    assert kinds("AKIA" + "A" * 12 + " AKIA123") == [("access", "AKIA" + "A" * 12)]
    assert kinds("f" * 31 + " " + "0a" * 16) == [("hex", "0a" * 16)]
    assert kinds(f"see {header}.eyJhIjoxfQ.c2ln") == [("jwt", f"{header}.eyJhIjoxfQ.c2ln")]
    assert kinds("eyJhbGciOiJub3Qx.eyJhIjoxfQ.c2ln") == []
    assert kinds(f"key {key} end") == [("key", key)]
    assert kinds(f"key {key[:-8]} end") == []
    found = {r.doc_id: r.spans for r in secret_scan.scan_documents(docs).collect()}
    assert found == {i: "hex:0:700" if i == 47 else "" for i in texts}
    assert secret_scan.scan_documents(nothing).count() == 0


def _made_up(rng: random.Random, parts: str, n: int) -> str:
    return " ".join("".join(rng.choice(parts.split()) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_languages_on_held_out_texts(spark, nothing):
    rng = random.Random(3)
    parts = {"en": "th ing er on and", "de": "sch ung ein ch über", "fr": "eau oi ent que é", "es": "ción ado los ez ñ", "xx": "zq kx vv"}
    rows = [(i, _made_up(rng, parts[lang], rng.randint(3, 60)), lang) for i, lang in enumerate(list(parts) * 60)]
    rows += [(1000, None, "en"), (1001, "12 !?", "en"), (1002, _made_up(rng, parts["fr"], 50), None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(frame).collect()}
    held = [(found[i].lang_pred, lang) for i, _, lang in rows[:300] if found[i].held_out]
    assert len(held) > 30 and sum(a == b for a, b in held) / len(held) > 0.95
    assert [found[i].lang_pred for i in (1000, 1001, 1002)] == ["und", "und", "fr"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.identify_languages(nothing).count() == 0


def test_training_does_not_grow_with_the_number_of_languages():
    families, roles = language_id._machines([f"{a}{b}x" for a in "abcdefghij" for b in "abcdefghij"] + ["ru", "uk", "pl", "cs", "sk", "bg"])
    assert len(families) == 101 and len(families["Slavic"]) == 6
    shares: dict[tuple[str, float], float] = {}
    for _, machine, side, share in roles:
        shares[machine, side] = shares.get((machine, side), 0) + share
    assert len(shares) == 2 * (101 + 15) and max(shares.values()) < language_id.SIDE + 0.01


def test_languages_are_learned_from_whole_texts(spark):
    # Made-up texts: the French ones open with a long notice in English.
    rng = random.Random(9)
    english, french = "th ing er on and", "eau oi ent que é"
    notice = lambda: _made_up(rng, english, 1000)[:4100]
    rows = [(i, f"{notice()} {_made_up(rng, french, 4000)}" if i % 2 else _made_up(rng, english, 1000), "fr" if i % 2 else "en") for i in range(60)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    plain = [language_id._features(_made_up(rng, parts, 300)) for parts in (english, french) * 10]
    assert model.predict(np.array(plain))[0] == ["en", "fr"] * 10


def test_quality_on_held_out_texts(spark, docs):
    rng = random.Random(4)
    good = lambda: _made_up(rng, "th ing er on and", rng.randint(20, 200)) + "."
    bad = lambda: rng.choice([lambda: good().upper().replace(" ", "!! "), lambda: good().replace(" ", " | "), lambda: "word " * 80])()
    rows = [(i, good() if i % 3 else bad()) for i in range(400)] + [(1000, None), (1001, "")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(5, None)], "doc_id bigint, quality int")
    found = {r.doc_id: r for r in quality.score_quality(frame, labels).collect()}
    held = [r for i, r in found.items() if i < 400 and r.held_out]
    assert len(held) > 50 and sum(r.predicted == int(r.doc_id % 3 > 0) for r in held) / len(held) > 0.95
    assert found[1000].score == found[1001].score
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.score_quality(frame.limit(0), labels).count() == 0
