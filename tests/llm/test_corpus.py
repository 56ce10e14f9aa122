"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import timeit
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import (
    contamination, mixing, page_text, personal_data, quality, repeats, secret_scan, simhash, tokens, toxicity,
)
from ledgerline.llm.common import stored_order

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = " ".join(f"word{i} runs over hill{i * 7}" for i in range(60))

# Made-up documents: NULL, empty, blank, repeated rows, near copies, a long text and made-up credentials.
ROWS = [
    (0, None, "a"), (1, "", "a"), (2, " \n\t ", None), (3, PROSE, "b"), (3, PROSE, "b"), (4, PROSE + " end", "b"),
    (5, "x " * 400, "c"), (6, PROSE[300:900], None), (7, "Café au lait\nCafé au lait\n| a | b |", "c"),
    (8, "token = abc123def and AKIA" + "A1" * 9 + " mail jo@mail.example.com", "a"),
    (9, " ".join(f"long{i}" for i in range(30000)), "a"), (10, "\n".join("a | b | c | d" for _ in range(40)), "c"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", source, len(text or ""), "clash", "clash") for i, text, source in ROWS]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, size string, words string"
    )


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_quality_counts_match_brute_force(docs, none):
    for row in quality.judge_documents(docs).collect():
        text = row.row.text or ""
        words = WORD.findall(text)
        grams = list(zip(words, words[1:], words[2:]))
        counts, covered = Counter(grams), set()
        for i, gram in enumerate(grams):
            covered |= {i, i + 1, i + 2} if counts[gram] > 1 else set()
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, 4, 6, 9}
    assert quality.keep_good_documents(none).count() == 0


def test_near_duplicate_groups_match_brute_force(spark, docs, none):
    rng = np.random.default_rng(3)
    marks = rng.integers(0, 1 << 63, 3000, np.int64)
    near = [int(m) ^ 1 << int(a) ^ 1 << int(b) for m, a, b in zip(marks[:900], rng.integers(0, 63, 900), rng.integers(0, 63, 900))]
    marks = np.unique(np.concatenate([marks, near, [int(marks[0]) ^ i for i in range(1500)]]))
    links = simhash.near_links(spark.createDataFrame([(int(m),) for m in marks], "fp long")).collect()

    def groups(pairs):
        lead = {int(m): int(m) for m in marks}

        def top(x):
            while lead[x] != x:
                lead[x] = lead[lead[x]]
                x = lead[x]
            return x

        for a, b in pairs:
            lead[max(top(a), top(b))] = min(top(a), top(b))
        return [top(int(m)) for m in marks]

    plain = [(int(marks[i]), int(marks[j])) for i in range(len(marks)) for j in np.flatnonzero(np.bitwise_count(marks[i] ^ marks) <= 3)]
    assert groups([(r.a, r.b) for r in links]) == groups(plain)

    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found[0] == found[1] == found[2] == 0 and found[3] == 3
    left = [r.doc_id for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(left) == sorted(set(found.values()))
    assert simhash.near_duplicates(none).count() == 0


def test_contamination_finds_copies_and_edits(spark, docs, none):
    item = "the quick heron crossed nine silver rivers before dawn while old millers counted their grain in silence"
    edited = item.replace("silver", "golden").replace("old ", "")
    items = spark.createDataFrame([(1, item), (2, None), (3, "a b")], "item_id long, text string")
    made = spark.createDataFrame(
        [(1, PROSE + " " + item + " " + PROSE), (2, PROSE + " " + edited), (3, PROSE), (4, None), (5, "the quick heron crossed")],
        "doc_id long, text string",
    )
    assert {(r.doc_id, r.item_id) for r in contamination.find_contamination(made, items).collect()} == {(1, 1), (2, 1)}
    assert {r.doc_id for r in contamination.drop_contaminated(made, items).collect()} == {3, 4, 5}
    assert contamination.find_contamination(none, items).count() == 0
    assert contamination.find_contamination(docs, items.where("false")).count() == 0


def test_documents_without_own_id_are_kept_apart(spark):
    item = "the quick heron crossed nine silver rivers before dawn while old millers counted their grain in silence"
    texts = [" ".join(f"{name}{k}" for k in range(80)) for name in ("ash", "elm", "oak", "fir")]
    # Made-up rows: two texts without an id, one of them twice, and two texts under one id.
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()]
    assert Counter(left) == Counter([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])])

    carriers = spark.createDataFrame([(None, item), (7, item)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    clean = contamination.drop_contaminated(docs.unionByName(carriers), items).collect()
    assert Counter((r.doc_id, r.text) for r in clean) == Counter(rows)


@pytest.mark.parametrize("every", [4, 5])
def test_contamination_finds_evenly_edited_copies(spark, every):
    # Made-up items; each document is one of them with every 4th or 5th word replaced.
    texts = [" ".join(f"w{item}x{k}" for k in range(24 + item)) for item in range(12)]
    edited = [" ".join(f"new{k}" if k % every == every - 1 else w for k, w in enumerate(t.split())) for t in texts]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    made = spark.createDataFrame([(i, f"{PROSE} {t} {PROSE}") for i, t in enumerate(edited)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in contamination.find_contamination(made, items).collect()}
    assert set(found) == {(i, i) for i in range(12)}
    for (item, _), score in found.items():
        n = 24 + item
        assert score == pytest.approx((n - n // every - 0.5 * ((n - 1) // every)) / n)


def test_mix_comes_near_its_targets(docs, none):
    rows = mixing.mix_documents(docs).collect()
    assert len(rows) == len(ROWS) and all(r.taken <= 3 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    by_source = {r.source: (r.target, sum(x.taken for x in rows if x.source == r.source)) for r in rows}
    assert sum(target for target, _ in by_source.values()) == pytest.approx(total)
    assert all(abs(taken - target) <= max(2, 0.01 * target) for target, taken in by_source.values())
    assert mixing.mix_documents(none).count() == 0


def without_repeats(texts):
    """Sizes, removed bytes and spans, and what is left, by comparing all strings of 200 bytes."""
    counts = Counter(data[k : k + 200] for _, data in texts for k in range(len(data) - 199))
    for i, data in texts:
        gone = np.zeros(len(data) + 200, bool)
        for k in range(len(data) - 199):
            if counts[data[k : k + 200]] > 1:
                gone[k : k + 200] = True
        kept = bytes(b for b, out in zip(data, gone) if not out)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        yield i, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()


def removed_from(docs):
    rows = repeats.remove_repeats(docs).collect()
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows)


def test_every_stretch_of_the_mix_is_near_the_weights(spark, scratch):
    # Made-up sources of equal size with weights 1, 2 and 3; half of the documents share an id.
    rows = [(i // 2 if i % 2 else 7, f"{'abc'[i % 3]}{i} " * 40, "abc"[i % 3]) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.repeat_documents(docs)
    assert mixed.columns == docs.columns
    mixed.write.parquet(f"{scratch}/mix")
    stored = spark.read.parquet(f"{scratch}/mix")
    sources = [r.source for r in stored.select("source", *[c.alias(f"o{i}") for i, c in enumerate(stored_order())]).orderBy("o0", "o1", "o2").collect()]
    for start in range(0, 9000, 900):
        counts = Counter(sources[start : start + 900])
        assert [counts[s] / 900 for s in "abc"] == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.05)
    # Each text is taken as often as the schedule says, whatever other texts share its id.
    times = Counter(r.text for r in stored.collect())
    assert {text[0] for text, n in times.items() if n > 1} == {"c"} and max(times.values()) == 2
    first = mixing.mix_documents(docs).where("taken > 0").orderBy("slot").limit(900).groupBy("source").count().collect()
    assert {r.source for r in first} == {"a", "b", "c"}


def test_repeated_strings_match_brute_force(docs, none):
    assert removed_from(docs) == sorted(without_repeats([(i, (text or "").encode()) for i, text, _ in ROWS]))
    assert repeats.remove_repeats(none).count() == 0


def test_repeated_strings_at_odd_places(spark):
    # Made-up texts: periodic ones, copies with edits at every distance, and one longer than a stretch with a copy across the cut.
    rng = np.random.default_rng(6)
    base = "".join(map(chr, rng.integers(97, 123, 3000)))
    texts = ["ab" * 300, "abc" * 67, "x" * 199, "x" * 200, "y" * 201, base, base[:199], base[500:700], base[900:1099] + "-"]
    for gap in (150, 199, 200, 201, 260, 400):
        edited = list(base)
        edited[::gap] = "#" * len(edited[::gap])
        texts.append("".join(edited))
    long = "".join(map(chr, rng.integers(97, 123, repeats.BYTES_AT_ONCE + 3000)))
    texts += [long, long[repeats.BYTES_AT_ONCE - 150 : repeats.BYTES_AT_ONCE + 150]]
    rows = [(i, text) for i, text in enumerate(texts)]
    assert removed_from(spark.createDataFrame(rows, "doc_id long, text string")) == sorted(without_repeats([(i, t.encode()) for i, t in rows]))


def test_token_files_round_trip(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE)
    tokenizer, at = Tokenizer.from_file(path), 0
    for row in sorted(tokens.encode_corpus(docs, path).collect(), key=lambda r: r.start):
        text = next(t for i, t, _ in ROWS if i == row.doc_id) or ""
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, tokens.END_ID]
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert tokens.encode_corpus(none, path).count() == 0


def test_word_encoder_equals_the_tokenizer_on_odd_texts():
    """Random strings of letters whose case, accents or marks could move the edges of words."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE), encoding="utf-8") as file:
        model = file.read()
    encoder, tokenizer, draw = tokens.WordEncoder(model), Tokenizer.from_str(model), random.Random(5)
    pieces = ["a", "B", "İ", "ß", "Σ", "ς", "'", "'s", "'LL", "1", "é", "e\u0301", "\u0338", "<", "|", "<|endoftext|>", " ", "  ",
              "\n", "\t", "\r", "\x0b", "\x85", "\u3000", "漢", "😀", ".", ",", "!!", "ǅ", "ᄀ", "ᅡ", "\u200d", "\x00", "word", "The"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(60))) for _ in range(4000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_word_encoder_parts_letters_from_punctuation_as_the_tokenizer_does(monkeypatch):
    """Letters that the clean-up takes apart join the punctuation after them; small limits forget and cut often."""
    monkeypatch.setattr(tokens, "REMEMBERED_PIECES", 50)
    monkeypatch.setattr(tokens, "BYTES_AT_ONCE", 200)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE), encoding="utf-8") as file:
        model = file.read()
    encoder, tokenizer = tokens.WordEncoder(model), Tokenizer.from_str(model)
    texts = ["\u0958. a\u0958!", None, "", "The the. THE, İ. ,.", "long " * 100, *(f"{letter}. A{letter}b!? {letter}" for letter in tokens.LETTERS)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    stretches = list(tokens._stretches(iter([batch[:3], batch[3:3], batch[3:]])))
    assert len(stretches) > 10 and pa.Table.from_batches(stretches).to_pylist() == batch.to_pylist()
    for stretch in stretches:
        ids, edges = encoder.encode_column(stretch.column(1))
        for text, start, stop in zip(stretch.column(1).to_pylist(), edges, edges[1:]):
            assert ids[start:stop].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)
    assert encoder.encode([]) == [] and encoder.encode(["\u0958."]) == [np.array(tokenizer.encode("\u0958.").ids, "<u4").tobytes()]


def test_token_manifest_joins_checksums_and_not_ids(spark, capsys):
    stored = spark.createDataFrame([(1, 0, 0, 2, [5, 1])], tokens.FILE_SCHEMA)
    tokens.token_manifest(stored).explain()
    plan = capsys.readouterr().out
    assert 0 <= plan.index("Join") < plan.index("MapInArrow")


def test_scanners_find_made_up_secrets_and_addresses(docs):
    secrets = {r.doc_id: r for r in secret_scan.scan_secrets(docs).collect()}
    assert (secrets[8].n_assign, secrets[8].n_access, secrets[0].spans) == (1, 1, "")
    kinds = [kind for _, kind, _ in secret_scan.find_secrets("key aGk3Zm9Qd2xLs8TzVb1NcR5y, id 123e4567-e89b-12d3-a456-426614174000")]
    assert kinds == [3]
    people = {r.doc_id: r for r in personal_data.scan_personal_data(docs).collect()}
    assert (people[8].n_email, people[0].spans) == (1, "")


def test_secret_scan_finds_lower_case_keys():
    # A made-up key without capitals that is not hexadecimal.
    assert secret_scan.find_secrets("see k3j9x0q2mz8v7w1p5r4t here") == [(4, 3, 24)]
    assert secret_scan.find_secrets("see internationalisationally here") == []


@pytest.mark.parametrize("before", ["uploads/2024/01/15/", "example_", "123e4567-e89b-12d3-a456-426614174000/"])
def test_secret_scan_finds_keys_beside_harmless_parts(before):
    key = "aGk3Zm9Qd2xLs8TzVb1NcR5y"  # made up
    assert secret_scan.find_secrets(before + key) == [(len(before), 3, len(before) + len(key))]
    assert secret_scan.find_secrets(before + "Holiday-Photos-Beach-12") == []


def test_candidate_model_holds_on_unseen_examples():
    model, thresholds = personal_data.train()
    rows = personal_data.labelled_examples(seed=99, n=900)
    right = [(model.score(personal_data.features(*row[:4])) >= thresholds[row[1]]) == bool(row[4]) for row in rows]
    assert np.mean(right) > 0.9


def test_toxicity_learns_from_training_rows_only(spark):
    rng = np.random.default_rng(1)
    # Made-up texts in which the word "grumblefoot" marks a toxic one.
    rows = [(i, " ".join(f"w{x}" for x in rng.integers(0, 300, 40)) + (" grumblefoot" if i % 5 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()}
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert np.mean([(scores[i] >= 0.7) == (i % 5 == 0) for i in held]) > 0.98
    assert 0 <= scores[600] < 0.7
    assert toxicity.train(docs, labels.where("false")).score(np.zeros(0, np.int64)) <= 0.5


def test_page_blocks_are_labelled_on_unseen_layouts():
    field = page_text.BlockField().fit(page_text.labelled_pages())
    pages = [(page_text.page_blocks(page), labels) for page, labels in page_text.labelled_pages(seed=77, n=100)]
    right = [a == b for blocks, labels in pages for a, b in zip(field.decode([f for _, f in blocks]), labels)]
    assert np.mean(right) > 0.98
    page = "<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two.<p>Three.</article><footer>&copy; x</footer>"
    assert page_text.main_text(page, field) == "A & B\nOne two.\nThree."
    assert page_text.main_text("", field) == ""


@pytest.fixture(scope="module")
def field():
    return page_text.BlockField().fit(page_text.labelled_pages())


PARTS = """<header><a href="/">Site</a></header><div class="sidebar"><h3>Latest</h3><ul><li><a href="/1">One more story</a></li></ul></div>
<div class="content"><h1>Of hills</h1><p>{0}</p><p>Read <a href="/x">this</a> first. {0}</p><ul><li>Short item<li>Another item</ul></div>
<section class="comments"><p>Great article, thank you for it.</p><p>I do not agree at all.</p></section><footer>© Site</footer>"""
LONG = "The path leads over three hills, past a farm and down to the river again. " * 3


@pytest.mark.parametrize("classes", ["", "single has-sidebar", "menu-open", "comments-open", "with-ads cookie-notice", "header footer nav"])
def test_article_under_any_outer_classes(field, classes):
    expected = ["Of hills", LONG.strip(), f"Read this first. {LONG}".strip(), "Short item", "Another item"]
    for page in (f'<html class="{classes}"><body>{{}}</body></html>', f'<body class="{classes}"><div id="page" class="{classes}">{{}}</div>'):
        assert page_text.main_text(page.format(PARTS.format(LONG)), field).split("\n") == expected


def test_broken_tags_are_no_text(field):
    page = '<article><p>Before <a href="x>this</a> and <b title="1 > 0">that</b> or <i title="<b>">more</i>. {}</p><p>Cut <a hre'
    assert page_text.main_text(page.format(LONG), field) == f"Before this and that or more. {LONG}".strip() + "\nCut"


@pytest.mark.parametrize("piece", ["<a ", "<li>item ", '<div class="menu x{}">', "<a \"'", "</p>x", "<p>word</b>"])
def test_long_pages_take_time_in_proportion(piece):
    def seconds(n):
        page = "".join(piece.replace("{}", str(i)) for i in range(n))
        return min(timeit.repeat(lambda: page_text.page_blocks(page), number=1, repeat=3))

    assert seconds(40_000) < 10 * seconds(10_000) + 0.05


def test_ordinary_lines_stay_and_loud_ones_go(spark):
    fine = ["# Introduction", "## Usage notes", "AT&T", "Cost: $5", "* item", "}", "#include <stdio.h>", "if (a) { return b; }", "Really?!"]
    loud = ["win### big$$$ now&&& here***", "BUY!! NOW!! ALL!! OUT!!", "home | news | about | help", "All rights reserved."]
    rows = spark.createDataFrame([(line,) for line in fine + loud], "line string")
    judged = {r.line: r.fails for r in rows.select("line", quality.line_fails(rows["line"]).alias("fails")).collect()}
    assert [line for line, fails in judged.items() if fails] == loud


def test_paths_of_words_are_no_secrets():
    assert secret_scan.find_secrets("at com/Articles/2024/How-To-Install-Python3-On-Windows10-And-MacOS12 now") == []
    # A made-up key beside 5000 made-up assignments, found once each and in time.
    text = "password=hunter22 " * 5000 + "aGk3Zm9Qd2xLs8TzVb1NcR5y"
    assert Counter(kind for _, kind, _ in secret_scan.find_secrets(text)) == {0: 5000, 3: 1}


def test_whole_account_numbers_are_marked():
    # A made-up number from the public example of the format.
    text = "to GB29 NWBK 6016 1331 9268 19 please"
    assert personal_data.find_personal_data(text, *personal_data.train()) == [(4, 3, 30)]
