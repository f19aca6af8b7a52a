"""Spelling variants, token ids and collocations against brute force, on made-up rows with
nulls, empty and long texts, repeats and ties."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from roadflow.llm import collocations as collocations_module
from roadflow.llm import spelling
from roadflow.llm.collocations import FILTER_BITS, _hash_counts, _phrase_counts, collocations
from roadflow.llm.encoding import decode_texts, encode_texts, parts
from roadflow.llm.spelling import spelling_variants, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def test_variants_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL", 64)   # many cells
    draw, words = random.Random(3), {"a" * 300: 5, "a" * 299 + "b": 20, "q": 3, "é": 9, "Ébc": 4, "ébc": 4}
    while len(words) < 700:
        word = "".join(draw.choices("abcé", k=draw.randint(1, 7)))
        words[word] = draw.choice([1, 2, 2, 5, 9, 40, 300])
    rows = spark.createDataFrame([*words.items(), (None, 7)], "word string, n long")
    found = {row.word: row for row in spelling_variants(rows).collect()}
    assert found.keys() == words.keys()
    forms = {}
    for word, n in words.items():
        near = sorted((other for other in words if one_edit(word, other)), key=lambda w: (-words[w], w))
        assert found[word].n_near == len(near)
        if near and words[near[0]] >= 2 * n:
            forms[word] = near[0]
        assert (found[word].form, found[word].form_n) == (forms.get(word), words.get(forms.get(word)))
    for word in words:
        root = word
        while root in forms:
            root = forms[root]
        assert found[word].root == root
    assert spelling_variants(rows.limit(0)).count() == 0


def test_words_are_whole_runs_of_letters(documents):
    rows = [(1, "Éclair éclair ABCDE-abcde abcd x1y"), (2, None), (3, ""), (4, "abcde " * 50_000), (4, "abcde")]
    assert {tuple(row) for row in word_counts(documents(rows)).collect()} == {
        ("Éclair", 1), ("éclair", 1), ("abcde", 50_003)}


def test_ids_equal_those_of_whole_texts_and_decode_to_them(documents, tokenizer):
    draw = random.Random(5)
    bits = [" ", "  ", "\n", "a", "bc", "'s", "12", "é", "日本", "<|endoftext|>", "\xa0", "...", "\t", "😀"]
    passage = "".join(draw.choices(bits, k=4000))
    rows = [(1, None), (2, ""), (3, passage), (4, "x" + passage), (4, passage + passage), (5, "a" * 100_000),
            (6, "a" + " " * 1_500_000 + "b")]
    rows += [(10 + n, "".join(draw.choices(bits, k=n * 20))) for n in range(60)]
    plain = Tokenizer.from_file(tokenizer)
    found = decode_texts(encode_texts(documents(rows), tokenizer), tokenizer).collect()
    assert sorted((row.doc_id, row.text) for row in found) == sorted((doc, text or "") for doc, text in rows)
    for row in found:
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode(row.text, add_special_tokens=False).ids


def test_chunks_of_a_shared_passage_are_equal():
    draw = random.Random(6)
    passage = " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(3000)).encode()
    first, second = set(parts(passage)), set(parts(b"Another start. " + passage))
    assert len(first & second) > 0.9 * len(first)


def best_phrases(rows, least, longest, top):
    counts, totals, found = {}, Counter(), []
    for lang, text in rows:
        of = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            of.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, of in counts.items():
        frequent = {phrase: n for phrase, n in of.items() if len(phrase) > 1 and n >= least}
        inner = {long[i:i + k] for long, n in frequent.items() for k in range(2, len(long))
                 for i in range(len(long) - k + 1) if n >= frequent[long[i:i + k]]}
        scored = []
        for phrase in frequent.keys() - inner:
            a = frequent[phrase]
            score, k = min((1000 * a * totals[lang] // (of[phrase[:k]] * of[phrase[k:]]), k)
                           for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), of[phrase[:k]], of[phrase[k:]]))
        found += [(lang, rank, text.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_collocations_equal_counts_of_all_phrases(spark):
    draw = random.Random(4)
    words = ["red", "Red", "wine", "of", "the", "é", "of the", "a\tb", "x.y", "the,", "\x00", "\n", "", "new york city"]
    rows = [(draw.choice(["en", "en", "fr", None]), " ".join(draw.choices(words, k=draw.randint(0, 80))))
            for _ in range(300)]
    rows += [("en", None), ("en", ""), ("de", "..."), ("en", "red wine " * 20_000), *rows[:20]]
    docs = spark.createDataFrame([(lang, text, "p", 1) for lang, text in rows],
                                 "lang string, text string, phrase string, n int")
    for top in (2000, 7):
        assert sorted(map(tuple, collocations(docs, 10, 5, top).collect())) == best_phrases(rows, 10, 5, top)
    assert collocations(docs.limit(0)).count() == 0


def test_tasks_pass_on_only_phrases_with_frequent_parts(monkeypatch):
    # All pairs of these letters are frequent, but of the longer phrases few besides u v w x y.
    draw, least = random.Random(7), 100
    words = " ".join(draw.choices([*"abcdefghijklmnopqrst", "u v w x y"], k=60_000)).split()
    texts = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [" ".join(words).encode()]})
    of = Counter(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    filters = []
    for _ in range(3):
        bits = np.zeros(FILTER_BITS, bool)
        for rows in _hash_counts(filters, 8)([texts]):
            assert len(rows) <= 8
            keys, counts = (rows[name].flatten().to_numpy() for name in ("keys", "counts"))
            bits[keys[counts >= least] & (FILTER_BITS - 1)] = True
        filters.append(np.packbits(bits, bitorder="little"))
    monkeypatch.setattr(collocations_module, "BLOCK_BYTES", 1)   # each text is a block
    passed = []
    for rows in _phrase_counts(filters, 5, 8)([texts, texts]):
        assert len(rows) <= 8
        passed += zip(rows["keys"].flatten().to_pylist(), rows["counts"].flatten().to_pylist(), strict=True)
    found = dict(passed)
    assert len(found) == len(passed)
    assert found.pop(b"") == 2 * len(words)
    assert found == {" ".join(phrase).encode(): 2 * n for phrase, n in of.items()
                     if all(of[phrase[i:i + 3]] >= least for i in range(max(1, len(phrase) - 2)))}
    assert len(found) < len(of) / 50
