"""Each operator against a plain version of itself, on small rows made up for these tests."""

import collections
import hashlib
import os
import random
import re
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from hitparade.llm import (bpe, license_scan, line_dedup, packing, quality_model, quality_rules, repeats, url_filter,
                           vector_search)
from hitparade.llm.near_duplicates import near_duplicates
from hitparade.llm.staging import keyed
from hitparade.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, at string, row int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: odd ones first, then pieces of six base texts, many of them shared or changed a little."""
    rng = random.Random(5)
    base = [" ".join("".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6))) for _ in range(90)) for _ in range(6)]
    texts = [None, "", " ", "\n\n", "a", "A b", "word " * 3000, "x" * 5000, "It's, we'll!  12 <|endoftext|> é à\t🎉", base[0], base[0]]
    for _ in range(110):
        words = rng.choice(base).split()
        for _ in range(rng.choice([0, 1, 2, 6])):
            words[rng.randrange(90)] = rng.choice(["new", "other", "Changed"])
        a = rng.choice([0, 0, 20])
        texts.append(" ".join(words[:45]) + "\n" + " ".join(words[45 + a:]))
    return list(enumerate(texts)) + [(None, "no id " * 30)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with two more columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "other", 1) for i, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing(docs, rows, empty):
    path = tokenizer("word_bpe_49k.json")
    pieces = packing.pack(docs, path, length=512).toPandas().sort_values(["sequence_id", "offset"])
    whole = pieces.sort_values("start").groupby("doc_id", dropna=False).ids.apply(b"".join).to_dict()
    library = Tokenizer.from_file(path)
    for i, text in rows[:-1]:
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert whole[i] == struct.pack(f"<{len(ids)}I", *ids)
    lengths = pieces.groupby("sequence_id").length.sum()
    assert (lengths[:-1] == 512).all() and list(lengths.index) == list(range(len(lengths)))
    assert (pieces.offset == pieces.groupby("sequence_id").length.cumsum() - pieces.length).all()
    assert packing.pack(empty, path).count() == 0


def test_near_duplicates(docs, rows, empty):
    sets = {}
    for i, text in rows[:-1]:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
        sets[i] = set(zip(words, words[1:])) or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: r for r in near_duplicates(docs, 2, 80).collect()}
    assert found.pop(None).kept
    assert {i: r.component_id for i, r in found.items()} == group
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates(empty).count() == 0


def distance(a, b):
    last = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        now = [i]
        for j, d in enumerate(b, 1):
            now.append(min(now[-1] + 1, last[j] + 1, last[j - 1] + (c != d)))
        last = now
    return last[-1]


def test_line_dedup(spark, empty):
    rng = random.Random(4)

    def changed(line):
        line = list(line)
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            i = rng.randrange(len(line))
            line[i:i + rng.choice([0, 1])] = rng.choice(["", "é", "🎉"])
        return "".join(line)

    base = ["".join(rng.choice("abcdef ") for _ in range(rng.randint(15, 40))) for _ in range(15)]
    rows = [(None, "short\n" + base[0]), (1, None), (2, "")] + [
        (i, "\n".join(changed(rng.choice(base)) for _ in range(rng.randint(1, 5)))) for i in range(3, 40)]
    seen, expected = [], {}
    for i, text in rows:
        lines = (text or "").split("\n")
        expected[i] = "\n".join([line for n, line in enumerate(lines) if len(line) < 20 or not any(
            abs(len(line) - len(s)) <= 2 and distance(line, s) <= 2 for s in seen + [x for x in lines[:n] if len(x) >= 20])])
        seen += [line for line in lines if len(line) >= 20]
    docs = spark.createDataFrame([(i, t, "other", 1) for i, t in rows], SCHEMA)
    assert {r.doc_id: r.text for r in line_dedup.dedup_lines(docs, min_chars=20).collect()} == expected
    assert line_dedup.dedup_lines(empty).count() == 0


def test_line_dedup_of_rows_that_come_twice(spark):
    docs = spark.createDataFrame([(1, "one line"), (2, "one line\nanother"), (2, "one line\nanother")], "doc_id long, text string")
    found = sorted((r.doc_id, r.n_removed, r.text) for r in line_dedup.dedup_lines(docs).collect())
    assert found == [(1, 0, "one line"), (2, 1, "another"), (2, 1, "another")]


def test_line_dedup_shuffles_only_texts_that_lose_lines(spark):
    lines = [f"line {i} stands in one text only" for i in range(300)]
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(lines)] + [(300, lines[7] + "\nand more")], "doc_id long, text string")
    removed = spark.createDataFrame([(300, [0])], "doc_id long, removed array<int>")
    docs = keyed(docs)
    removed = removed.join(docs, "doc_id").select("at", "row", "removed")
    found = line_dedup._with_removed(docs, removed)
    assert {r.doc_id: r.removed for r in found.collect()} == {i: [0] if i == 300 else None for i in range(301)}
    assert found.where("possible").count() < 10


def test_line_dedup_covers_short_lines(spark):
    """Exact copies go at any length; near copies may differ by one edit for each ten characters, up to two."""
    rng = random.Random(8)
    base = ["".join(rng.choice("abcdef") for _ in range(n)) for n in (1, 2, 5, 8, 9, 10, 11, 12, 15, 18, 19, 20, 21, 22, 30, 45)]

    def changed(line):
        line = list(line)
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            i = rng.randrange(len(line) + 1)
            line[i:i + rng.choice([0, 1])] = rng.choice(["", "x", "é"])
        return "".join(line)

    rows = [(i, "\n".join([*(changed(rng.choice(base)) for _ in range(6)), "", " \t"])) for i in range(60)]
    seen, expected = [], {}
    for i, text in rows:
        kept = []
        for line in text.split("\n"):
            near = any(distance(line, s) <= min(2, len(line) // 10, len(s) // 10) for s in seen)
            if not line.strip() or not near:
                kept.append(line)
            seen.append(line)
        expected[i] = "\n".join(kept)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()} == expected


def test_url_filter(spark):
    pages = spark.createDataFrame(
        [(1, "http://A.example.net/en/x?q"), (2, "https://b.net/"), (3, None), (4, "no address"), (5, "http://www.z.com/p/?a"),
         (6, "http://z.com/q"), (7, "http://example.com/de/1#a"), (7, "ftp://mynet/de/1")], "page_id long, url string")
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "example.net", "/en/"),
             url_filter.Rule("block", "example.com", "/de/")]
    listed = spark.createDataFrame([("https://z.com/p",), (None,)], "url string")
    got = [tuple(r) for r in url_filter.filter_urls(pages, listed, rules).orderBy("page_id", "host").collect()]
    assert got == [(1, "a.example.net", "/en/x", "example.net/en/", "allow"), (2, "b.net", "/", "net/", "block"),
                   (3, "", "", None, "allow"), (4, "", "", None, "allow"), (5, "www.z.com", "/p/", None, "block"),
                   (6, "z.com", "/q", None, "allow"), (7, "example.com", "/de/1", "example.com/de/", "block"),
                   (7, "mynet", "/de/1", None, "allow")]


def test_quality_rules(docs, rows, empty):
    found = {r.doc_id: r for r in quality_rules.apply_rules(docs).collect()}
    for i, text in rows:
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = list(zip(words, words[1:], words[2:]))
        times = collections.Counter(runs)
        repeated = {n + k for n, run in enumerate(runs) if times[run] > 1 for k in range(3)}
        r = found[i]
        assert tuple(r)[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                 len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.base_failed and r.kept)
    assert quality_rules.apply_rules(empty).count() == 0


def test_quality_rules_in_any_order(spark):
    """Made-up texts that each break one rule of the cascade, or none."""
    plain = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    texts = {"kept": plain, "symbols": [w[:1] + "#$%" for w in plain] + plain, "capitals": [w.upper() for w in plain],
             "long": [w * 4 for w in plain], "digits": [str(1000 + i) for i in range(60)],
             "lines": plain + ["\nsame"] * 8}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts.values())], "doc_id long, text string")
    for rules in (quality_rules.RULES, quality_rules.RULES[::-1]):
        found = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.apply_rules(docs, rules).collect()}
        assert found == {i: (False, name == "kept") for i, name in enumerate(texts)}
    never = quality_rules.Rule("never", lambda texts: np.zeros(len(texts), bool))
    assert quality_rules.cheapest_order(docs, [never, *quality_rules.RULES])[-1] is never


def test_quality_model_on_held_out_documents(spark, sf_dir, empty):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality_model.train(docs, labels.where(~held_out))
    both = quality_model.score(docs, model).join(labels.where(held_out), "doc_id").toPandas()
    assert (both.predicted == both.quality).mean() > 0.95
    assert quality_model.train(empty, labels).score(np.zeros((1, 12)))[0] == 0.5


def test_quality_threshold_counts_all_labels(spark):
    """Made-up words of marks and digits, all with scores of their own; the model leaves out as many as are labelled bad."""
    n, i = 28, F.col("id")
    marks = [F.repeat(F.lit(c), (F.floor(i / n**k) % n).cast("int")) for k, c in enumerate("#!1")]
    docs = spark.range(n**3).select(i.alias("doc_id"), F.concat(F.lit("w"), *marks).alias("text"))
    bad = i % n + 2 * (F.floor(i / n) % n) + F.xxhash64("id") % 20 >= 60
    labels = spark.range(n**3).select(i.alias("doc_id"), F.when(bad, 0).otherwise(1).alias("quality"))
    scores = quality_model.score(docs, quality_model.train(docs, labels))
    assert scores.where("predicted = 0").count() == labels.where("quality = 0").count()


def test_license_scan(spark, empty):
    notice = license_scan.NOTICES["MIT"][1].split()
    changed = [*notice[:30], "altered", *notice[31:]]
    docs = spark.createDataFrame([(1, "x " * 57 + " ".join(changed) + " y" * 99), (2, None), (3, "the MIT License"),
                                  (4, "a b\nLicensed under CC BY-NC 4.0.")], "doc_id long, text string")
    found = {(r.doc_id, r.license): (r.first_word, r.containment) for r in license_scan.scan_licenses(docs).collect()}
    assert set(found) == {(1, "MIT"), (4, "CC-BY-NC-4.0")}
    assert found[1, "MIT"][0] == 57 and 0.8 <= found[1, "MIT"][1] < 1
    assert license_scan.scan_licenses(empty).count() == 0


def test_license_scan_tells_licences_apart(spark):
    """Every notice is found under its own name, also between others of its family and with a word changed."""
    notices = [(name, text) for name, texts in license_scan.NOTICES.items() for text in texts]
    rows = [(i, f"some words before {text} and after") for i, (_, text) in enumerate(notices)]
    gnu = [license_scan.NOTICES[x][0] for x in
           ("GPL-2.0-or-later", "GPL-3.0-or-later", "GPL-3.0-only", "AGPL-3.0-or-later")]
    rows += [(1000, "\n".join(gnu)), (1001, gnu[0].replace("redistribute", "share")), (1002, "All rights. Reserved rights")]
    found = {}
    for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id", "first_word").collect():
        found.setdefault(r.doc_id, []).append(r.license)
    assert found == {i: [name] for i, (name, _) in enumerate(notices)} | {
        1000: ["GPL-2.0-or-later", "GPL-3.0-or-later", "GPL-3.0-only", "AGPL-3.0-or-later"], 1001: ["GPL-2.0-or-later"], 1002: ["LicenseRef-All-Rights-Reserved"]}


def test_vector_search(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.integers(-9, 9, (600, 8)))] + [(700, None), (None, [1]), (701, [5])]
    vectors = spark.createDataFrame(rows, "vec_id long, components array<long>")
    found = vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5).toPandas()
    known = {i: np.pad(v, (0, 8 - len(v))) for i, v in rows if i is not None and v}
    for q in range(0, 600, 50):
        best = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:5]
        got = found[found.query_id == q].sort_values("rank")
        assert [(-s, i) for s, i in zip(got.score, got.vec_id)] == best


def test_byte_pairs(docs, rows):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, path), path).collect()}
    for i, text in rows:
        assert found[i].ids == library.encode(text or "", add_special_tokens=False).ids
        assert found[i].text == (text or "")


def test_suffix_array():
    rng = random.Random(3)
    for _ in range(3000):
        text = bytes(rng.randrange(rng.choice([1, 2, 3, 26])) for _ in range(rng.randint(0, 30)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def without_repeats(rows):
    """Hash of what is left of each text, null ids first."""
    seen, left = set(), {}
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for start in range(len(raw) - 99):
            if raw[start:start + 100] in seen:
                gone[start:start + 100] = b"\1" * 100
            seen.add(raw[start:start + 100])
        left[i] = hashlib.sha256(bytes(x for x, g in zip(raw, gone) if not g)).hexdigest()
    return left


@pytest.mark.parametrize("name_bytes", [repeats.NAME_BYTES, 0])
def test_repeated_passages(docs, rows, empty, name_bytes):
    found = repeats.drop_repeats(docs, name_bytes=name_bytes).collect()
    assert {r.doc_id: hashlib.sha256(r.kept).hexdigest() for r in found} == without_repeats(rows)
    assert repeats.drop_repeats(empty).count() == 0


def test_passages_around_one_phrase(spark):
    """A phrase of 80 bytes stands in 300 made-up texts, between few different neighbours; two texts are periodic."""
    rng = random.Random(9)
    phrase = "".join(rng.choice("abcdefgh ") for _ in range(80))
    beside = ["".join(rng.choice("xyz") for _ in range(12)) for _ in range(6)]
    rows = [(i, f"{i} {rng.choice(beside)}{rng.choice(beside)}{phrase}{rng.choice(beside)}{rng.choice(beside)} {i}")
            for i in range(300)] + [(300, "one two three " * 400), (301, "wo three one t" * 300 + phrase * 3)]
    found = repeats.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"), name_bytes=2000).collect()
    assert {r.doc_id: hashlib.sha256(r.kept).hexdigest() for r in found} == without_repeats(rows)
