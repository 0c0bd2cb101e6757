"""Repeated word windows, periodic runs and fill-in-the-middle texts against plain versions of each."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from boostlens.llm.fill_in_middle import fill_in_middle, restore_documents
from boostlens.llm.periodic_runs import collapse_runs
from boostlens.llm.repeated_windows import WINDOW, drop_repeated_windows

from .frames import SCHEMA, documents, odd_documents, words

WORD = r"[^\x20\x09-\x0D]+"


def _without_known_windows(rows):
    """For each (key, text): number of words, and the words that no earlier key's window covers."""
    split = [(k, re.findall(WORD, t or "")) for k, t in rows]
    smallest = {}
    for k, w in split:
        for i in range(len(w) - WINDOW + 1):
            if k is not None:
                window = tuple(w[i:i + WINDOW])
                smallest[window] = min(k, smallest.get(window, k))
    out = []
    for k, w in split:
        gone = set()
        for i in range(len(w) - WINDOW + 1):
            if k is not None and smallest[tuple(w[i:i + WINDOW])] < k:
                gone.update(range(i, i + WINDOW))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((k, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=repr)


def _texts_with_passages():
    """Made-up texts that share passages, some of them at their edges, and many common words."""
    pick = random.Random(5)
    passages = [words(pick.randint(12, 60), 100 + i).split() for i in range(6)] + [["la"] * 40, ["a", "b"] * 15]
    texts = []
    for i in range(300):
        parts = [words(pick.randint(0, 30), 1000 + i).split()]
        for _ in range(pick.randint(0, 3)):
            p = pick.choice(passages)
            cut = pick.randint(0, len(p) // 3)
            parts += [p[cut:], words(pick.randint(0, 20), pick.randint(0, 10**6)).split()]
        texts.append(pick.choice([" ", "\n", " \t "]).join(w for part in parts for w in part))
    return texts + texts[:40] + [" x y é " * 20, ""]


@pytest.mark.parametrize("max_together", [16384, 3])
def test_windows_of_earlier_documents_are_removed(spark, max_together):
    texts = _texts_with_passages()
    random.Random(1).shuffle(texts)
    df = documents(spark, texts).unionByName(odd_documents(spark))
    found = drop_repeated_windows(df, max_together=max_together).select("doc_id", "n_words", "n_removed", "kept_sha256")
    assert sorted((tuple(r) for r in found.collect()), key=repr) == _without_known_windows(
        [(r.doc_id, r.text) for r in df.collect()])


def test_removed_spans_and_kept_words_agree(spark):
    shared = words(30, 7)
    df = documents(spark, ["one two " + shared, "three " + shared + " four"])
    first, second = drop_repeated_windows(df).orderBy("doc_id").collect()
    assert first.spans == [] and first.kept is None and first.n_removed == 0
    assert [tuple(s) for s in second.spans] == [(1, 31)] and second.kept == "three four"


def _plain_runs(w):
    """Every run by trying all periods at all places."""
    found = []
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            end = i
            while end + q < len(w) and w[end] == w[end + q]:
                end += 1
            length = end + q - i
            if end > i and length >= max(6, 4 * q) and not any(
                    all(w[j] == w[j + d] for j in range(i, i + length - d)) for d in range(1, q)):
                found.append((i, length, q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_a_search_of_all_periods(spark):
    pick = random.Random(9)
    texts = []
    for i in range(200):
        w = []
        for _ in range(pick.randint(0, 5)):
            root = [pick.choice("abc") for _ in range(pick.randint(1, 9))]
            w += (root * 8)[:pick.randint(1, 5) * len(root) + pick.randint(0, len(root))]
            w += [pick.choice("abcdefgh") for _ in range(pick.randint(0, 4))]
        texts.append(" ".join(w))
    df = documents(spark, [*texts, "a " * 5, "a " * 6, "x " * 3000, "a b " * 4 + "a c"]).unionByName(
        odd_documents(spark).where("length(text) < 1000 or text is null"))
    split = {(r.doc_id, r.text): re.findall(WORD, r.text or "") for r in df.collect()}
    expected = []
    for (k, _), w in split.items():
        runs = _plain_runs(w) if len(w) < 3000 else [(0, 3000, 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((k, len(w), runs, " ".join(x for i, x in enumerate(w) if i not in gone)))
    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(df).distinct().collect()]
    assert sum(len(f[2]) for f in found) > 100
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_long_text_without_runs_stays_as_it_is(spark):
    text = words(30_000, 3)
    row, = collapse_runs(documents(spark, [text])).collect()
    assert row.runs == [] and row.collapsed == text


def test_middles_move_and_come_back(spark):
    texts = [words(40, i) + " Ünïcödé 漢字 🎵 <" for i in range(300)] + ["has <S> inside", "<P", "a", "é"]
    forms = {"plain": 0, "psm": 0, "spm": 0}
    for r in fill_in_middle(documents(spark, texts)).collect():
        forms[r.form] += 1
        text = texts[r.doc_id]
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        assert r.n == len(units)
        draws = [int(hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(d % (r.n + 1) for d in draws[:2])
        prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, a), (a, b), (b, None)))
        if re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
            assert (r.form, r.output, r.prefix_chars) == ("plain", text, None)
        else:
            spm = draws[3] % 100 < 20
            assert r.form == ("spm" if spm else "psm")
            assert r.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}")
            assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
    assert min(forms.values()) > 10 and forms["psm"] > forms["spm"]
    back = restore_documents(fill_in_middle(documents(spark, texts))).select("doc_id", "restored").collect()
    assert {r.doc_id: r.restored for r in back} == dict(enumerate(texts))


def test_odd_texts_come_back_whole(spark):
    back = restore_documents(fill_in_middle(odd_documents(spark))).select("doc_id", "restored").collect()
    assert sorted((tuple(r) for r in back), key=repr) == sorted(
        ((r.doc_id, r.text or "") for r in odd_documents(spark).collect()), key=repr)


@pytest.mark.parametrize("operator", [drop_repeated_windows, collapse_runs, fill_in_middle])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
