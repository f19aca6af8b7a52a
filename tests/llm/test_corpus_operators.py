"""Corpus operators against brute force on small made-up rows with nulls, empty and long
texts, repeats and ties."""

import random
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import without_near_copies
from roadflow.llm.extraction import main_text
from roadflow.llm.licenses import NOTICES, find_licenses, license_report, words_of
from roadflow.llm.near_copies import near_copies
from roadflow.llm.packing import Limits, pack_texts
from roadflow.llm.passages import PASSAGE, remove_repeats
from roadflow.llm.quality import score_quality
from roadflow.llm.rollups import TokenTotals, count_tokens, deleted, inserted, revised
from roadflow.llm.secrets import PATTERNS, find_secrets, redact
from roadflow.llm.tiling import find_leaks, tile
from roadflow.llm.topk import top_products


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghilmnoprstuvé", k=draw.randint(1, 9))) for _ in range(words))


ODD = [(1, None), (2, ""), (3, "one"), (4, "one"), (5, "   "), (6, prose(6, 4000)), (7, prose(7, 300)), (7, prose(7, 300))]


def test_packing_places_every_token_once(documents, tokenizer):
    rows = ODD + [(n, prose(n, n)) for n in range(10, 60)]
    pieces = pack_texts(documents(rows), tokenizer, Limits(128, 8, 100)).collect()
    plain, found, places = Tokenizer.from_file(tokenizer), defaultdict(list), defaultdict(list)
    for p in pieces:
        found[p.doc_id].append((p.start, p.ids))
        places[p.sequence_id].append((p.offset, p.length, p.loss_tokens))
        assert zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32
    for doc, text in rows:
        if doc != 7:
            ids = [i for _, part in sorted(found[doc]) for i in part]
            assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
    for parts in places.values():
        parts.sort()
        assert [at for at, *_ in parts] == [sum(n for _, n, _ in parts[:i]) for i in range(len(parts))]
        assert len(parts) <= 8 and sum(n for _, n, _ in parts) <= 128 and sum(loss for *_, loss in parts) <= 100


def test_near_copies_equal_components_of_all_pairs(documents):
    rows = list(ODD)
    for family in range(3):
        words = prose(100 + family, 120).split()
        for copy in range(40):
            changed = list(words)
            for edit in range(copy % 4):
                changed[random.Random(copy * 7 + edit).randrange(120)] = f"edit{copy}{edit}"
            rows.append((1000 * (family + 1) + copy, " ".join(changed)))
    sets = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {doc: low if group == high else group for doc, group in label.items()}
    result = near_copies(documents(rows)).collect()
    assert len(result) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in result} == {
        doc: (len(sets[doc]), label[doc], label[doc] == doc) for doc in sets}


def test_training_documents_overlap_by_less_than_four_fifths(spark, documents):
    words = prose(50, 204).split()
    # 200 shingles each, and another word changes five of them.
    changed = [f"new{n}" if n in (40, 80, 120, 160) else word for n, word in enumerate(words)]
    shared = len({tuple(words[i:i + 5]) for i in range(200)} & {tuple(changed[i:i + 5]) for i in range(200)})
    assert 0.8 <= shared / (400 - shared) < 0.85
    docs = documents([(1, " ".join(words)), (2, " ".join(changed)), (3, prose(51, 204))])
    assert {r.doc_id for r in without_near_copies(spark, docs, "").collect()} == {1, 3}
    assert all(r.kept for r in near_copies(docs, overlap=0.85).collect())


def test_repeated_passages_equal_a_scan_of_all_passages(documents):
    shared = prose(1, 60)
    rows = [(1, None), (2, ""), (3, shared), (4, shared), (5, prose(5, 20) + shared[:150] + prose(6, 20)),
            (6, "na " * 200), (7, shared[40:260] + "na " * 50), (8, prose(8, 5000)), (9, "x" + prose(8, 5000)[5000:9000])]
    seen, expected = set(), {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - PASSAGE + 1):
            if data[i:i + PASSAGE] in seen:
                gone[i:i + PASSAGE] = [True] * PASSAGE
            seen.add(data[i:i + PASSAGE])
        expected[doc] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    assert {r.doc_id: bytes(r.kept) for r in remove_repeats(documents(rows)).collect()} == expected


def test_texts_are_shuffled_once_to_remove_repeats(spark, documents, scratch):
    documents([(n, prose(n, 20) + prose(n % 3 + 100, 60)) for n in range(9)]).write.parquet(f"{scratch}/documents")
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)   # as for tables that are too large to broadcast
    cut = remove_repeats(session.read.parquet(f"{scratch}/documents"))
    assert len(cut.collect()) == 9
    final = cut._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("ReusedExchange") == 1


def test_secrets_and_redaction(documents):
    # Made-up credentials.
    key = "9f86d081884c7d659a2feaa0c55ad015"
    rows = [*ODD, (20, f'é😀 Token = "{key}" end'), (21, "AKIA" + "ABCD1234" * 2), (22, "password: abc"), (23, "api_key=abcdef")]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind != "random"]
             for r in find_secrets(documents(rows)).collect()}
    assert found[20] == [("assign", 3, 12 + len(key)), ("hex", 12, 12 + len(key))]
    assert found[21] == [("access", 0, 20)] and found[22] == [] and found[23] == [("assign", 0, 14)] and found[1] == []
    clean = {r.doc_id: r.text for r in redact(documents(rows)).collect()}
    assert clean[20] == 'é😀 [secret]" end' and clean[22] == "password: abc" and clean[1] is None


def test_many_secrets_in_one_text(documents):
    # Made-up credentials that overlap, touch and stand at both ends, against a plain loop.
    draw = random.Random(5)
    parts = [draw.choice(["é 😀 plain words\n", "token=" + "abc123" * 3 + ";", "secret: 'xyz", f"{draw.getrandbits(120):030x}, ",
                          "password=" + "0123456789abcdef" * 2 + " "]) for _ in range(3000)]
    text = "token=abcdef " + "".join(parts) + "api_key=abcdef"
    spans = sorted((m.start(), m.end()) for pattern, group, least in PATTERNS.values()
                   for m in re.finditer(pattern, text) if len(m[group]) >= least)
    row = find_secrets(documents([(1, text)])).first()
    assert [(s.start, s.end) for s in row.spans if s.kind != "random"] == spans
    at, kept = 0, []
    for start, end in [(s.start, s.end) for s in row.spans] + [(len(text), len(text))]:
        if start >= at:
            kept.append(text[at:start])
        at = max(at, end)
    assert redact(documents([(1, text)])).first().text == "[secret]".join(kept)


def test_lone_random_keys_among_ordinary_runs(documents):
    # Made-up keys, each alone in its text, among many paths and long names.
    draw = random.Random(11)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = {n: "".join(draw.choices(symbols, k=n)) for n in range(20, 65)}
    words = ("the report of new members and other people who travel between northern cities during long winter "
             "months with several large wooden boxes").split()
    joins = [lambda w: "/".join(w), lambda w: "_".join(w).upper(), lambda w: "".join(map(str.title, w)),
             lambda w: f"2024/{draw.randint(10, 12)}/{draw.randint(10, 28)}/" + "-".join(w)]
    plain = {1000 + n: joins[n % 4](draw.choices(words, k=6)) for n in range(3000)}
    found = {r.doc_id for r in find_secrets(documents([*keys.items(), *plain.items()])).collect()
             if any(s.kind == "random" for s in r.spans)}
    assert len(found & set(keys)) >= 43
    assert len(found - set(keys)) <= 3


def test_quality_on_held_out_rows(spark, documents):
    rows = [(n, prose(n, 80) if n % 2 else "### $$$ " * 30 + prose(n, 9)) for n in range(300)]
    labels = spark.createDataFrame([(n, n % 2, 0) for n in range(300)], "doc_id long, quality int, toxic int")
    scores = score_quality(documents(rows + [(1000, None), (1001, "")]), labels).collect()
    assert len(scores) == 302 and all(0 <= r.score <= 1 for r in scores)
    assert all(r.predicted == r.doc_id % 2 for r in scores if r.held_out and r.doc_id < 300)
    unlabelled = score_quality(documents(ODD), labels.limit(0)).collect()
    assert {r.score for r in unlabelled} == {0.5}


def test_leaks_found_in_any_order(spark, documents):
    item, other = prose(1, 40).replace("é", "e"), prose(2, 40)
    words = item.split()
    turned = " ".join([*words[20:], "between", *words[:20]])
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "")], "item_id long, text string")
    rows = [*ODD, (20, f"{prose(9, 50)} {item} {prose(10, 50)}"), (21, turned), (22, " ".join(words[:12]))]
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents(rows), items).collect()} == {(20, 1), (21, 1)}
    assert find_leaks(documents(rows), items.limit(0)).count() == 0


def test_short_items_leak_when_reordered_or_edited(spark, documents):
    words = [f"word{n}" for n in range(15)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    rows = [(1, " ".join(words[7:] + ["between"] + words[:7])), (2, " ".join([*words[:7], "other", *words[8:]])),
            (3, " ".join(words[:8]))]
    assert {r.doc_id for r in find_leaks(documents(rows), items).collect()} == {1, 2}


def test_tiles_take_the_longest_run_first():
    doc, item = (np.array(list(map(ord, text)), np.uint64) for text in ("abcdeXbcdefg", "abcdefg"))
    assert tile(doc, item, 2) == [(6, 1, 6)]


def test_license_places(documents):
    rows = [*ODD, (20, "The MIT License; mit-license"), (21, "Licensed under CC BY-NC 4.0.")]
    found = {r.doc_id: r for r in license_report(documents(rows)).collect()}
    assert (found[20].n_words, found[20].n_base, found[20].first_word, found[20].last_word) == (5, 2, 1, 3)
    assert (found[21].base_labels, found[21].labels) == ("", "cc-by-nc")
    assert found[1].n_words == 0 and found[1].first_word is None and found[1].score == 0


def test_each_part_of_a_licence_is_found_by_itself(documents):
    rows = [(n, f"{prose(n, 30)} {text} {prose(n + 500, 30)}") for n, (_, text) in enumerate(NOTICES)]
    # Other words in place of a name, as where a notice was filled in.
    rows += [(900, "Neither the name of Blue River Works nor the names of its contributors may be used to endorse or promote "
                   "products derived from this software without specific prior written permission."), (901, prose(1, 3000))]
    found = {r.doc_id: r for r in find_licenses(documents(rows)).collect()}
    for n, (label, text) in enumerate(NOTICES):
        assert [(m.label, m.word, m.end) for m in found[n].notices] == [
            (label, 30, 30 + len(words_of(text.encode())))]
    assert [m.label for m in found[900].notices] == ["bsd"] and not found[901].notices


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain", "plain"),
    ("<body><nav>menu</nav><article><h1>A &amp; b</h1><p><b>One\n two<br>three<p>Four</article><footer>f</footer>",
     "A & b\n\nOne two three\n\nFour"),
    ("<div class='post'><p>Long text, with marks.</p><p>End</p><div class='comments'><p>Nice!</p></div></div><div>x</div>",
     "Long text, with marks.\n\nEnd"),
])
def test_main_text(html, text):
    assert main_text(html) == text


LINES = [f"Sentence {n} of the text, which has some length, and ends here." for n in range(6)]


@pytest.mark.parametrize("part", ["<ul><li>{}</ul>", "<table><tr><td>{}</table>", "<blockquote><p>{}</blockquote>",
                                  "<section><p>{}</section>"])
def test_main_text_keeps_what_stands_beside_a_heavy_part(part):
    heavy = part.format(" ".join(LINES * 3))
    html = f"<div><a href=x>Home</a></div><div id=content><h1>Title</h1><p>{LINES[0]}</p>{heavy}<p>{LINES[1]}</p></div>"
    assert main_text(html) == "\n\n".join(["Title", LINES[0], " ".join(LINES * 3), LINES[1]])


@pytest.mark.parametrize("before, after", [
    ("<div class='content with-sidebar'>", "</div>"), ("<form action=x>", "</form>"),
    ("<div><div class='elementor-widget-text-editor'>", "</div></div>")])
def test_main_text_in_an_element_named_like_furniture(before, after):
    text = "".join(f"<p>{line}</p>" for line in LINES)
    html = f"<nav><a href=x>Home</a></nav>{before}{text}<div class=sidebar><p>Other news</div>{after}<footer>Imprint</footer>"
    assert main_text(html) == "\n\n".join(LINES)
    sections = "".join(f"<div class=form-row><p>{line}</p></div>" for line in LINES)
    assert main_text(f"<nav>Home</nav>{sections}") == "\n\n".join(LINES)


@pytest.mark.parametrize("named", ["section id=comments", "div class='post-comments'", "div class='cookie-notice'", "div class=ads"])
def test_comments_and_notices_stay_out_whatever_their_weight(named):
    heavy = f"<{named}>" + "".join(f"<div><p>{line}</p></div>" for line in LINES * 3) + f"</{named.split()[0]}>"
    assert main_text(heavy) == ""
    assert main_text(f"<div class='post comments-open'><h1>Title</h1><p>{LINES[0]}</p></div>{heavy}") == f"Title\n\n{LINES[0]}"
    assert main_text(f"<div class='page with-comments has-ads'><p>{LINES[0]}</p>{heavy}</div>") == LINES[0]


@pytest.mark.parametrize("part", ["<div>a", "<form>a", "<a ", "<a", "<a \"", "<!", "</p>", "<div class=menu><b>a</b></i>"])
def test_time_grows_with_the_length_of_a_page(part):
    def seconds(size):
        start = time.process_time()
        main_text(part * (size // len(part)))
        return time.process_time() - start
    assert seconds(1_000_000) < 40 * max(seconds(100_000), 0.02)


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    rows = [(n, draw.integers(-2, 3, 8).astype(float).tolist()) for n in range(120)]
    odd = [(200, None), (201, [None] * 8), (202, [float("nan")] * 8), (None, [1.0] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in sorted(top_products(vectors, vectors.where("vec_id % 20 = 0"), 5).collect(), key=lambda r: r.rank):
        found[r.query_id].append((r.vec_id, r.score))
    for query in range(0, 120, 20):
        scores = [(-int(np.dot(np.array(v) * 64, np.array(rows[query][1]) * 64)), n) for n, v in rows if n != query]
        assert found[query] == [(n, -score) for score, n in sorted(scores)[:5]]
    assert top_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_token_totals_follow_changes_once(spark, documents, tokenizer, scratch):
    totals = TokenTotals(spark, scratch)
    assert totals.read().count() == 0
    before = count_tokens(documents(ODD), tokenizer, "v1")
    assert totals.commit("first", inserted(before)) and not totals.commit("first", inserted(before))
    after = count_tokens(documents([(3, "one two three")]), tokenizer, "v1")
    totals.commit("second", revised(before.where("doc_id = 3"), after))
    totals.commit("third", deleted(before.where("doc_id = 7")))
    expected = {r.doc_id: r.tokens for r in before.collect()} | {3: after.first().tokens, 7: 0}
    row = totals.read().first()
    assert (row.source, row.tokenizer, row.documents, row.tokens) == ("s", "v1", len(ODD) - 2, sum(expected.values()))
