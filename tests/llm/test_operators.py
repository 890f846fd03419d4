"""The corpus operators against plain Python versions, on small made-up rows."""

import glob
import hashlib
import os
import random
import re
import textwrap
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textlens.llm import classifier, licenses, line_dedup, mixing, outliers, packing, pivots, repeats, simhash, surrogates
from textlens.llm.components import connected_components
from textlens.llm.storage import SHUFFLE_CLEANUP, stored
from textlens.llm.suffixes import common_prefixes, suffix_array

WORDS = "river stone window garden market signal paper winter bridge candle engine forest harbor island jacket kettle".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ed", "ing"]) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: null, empty, blank, exact and near copies, a shared passage, a long one."""
    shared = prose(99, 80)
    texts = [None, "", " \n ", prose(1, 60), prose(1, 60), prose(1, 59) + " end", prose(2, 5000), shared, f"{prose(3, 40)}\n{shared}", "a " * 700, "河川の石の窓"]
    rows = [(k, text, "en" if k % 2 else None, "s1", 7) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, label int")


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def test_components(spark):
    chain = [(k, k + 1) for k in range(1, 40)] + [(100, 99), (99, 99), (100, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(2, 41)} | {100: 99}


def test_simhash_links_every_near_fingerprint(spark):
    draw = random.Random(5)
    base = [draw.getrandbits(64) for _ in range(40)]
    near = {x ^ sum(1 << b for b in draw.sample(range(64), k)) for x in base for k in (1, 2, 3)} | set(base)
    signed = [x - (1 << 64) if x >> 63 else x for x in near]
    for most in (1, 2, 3, 4):
        found = simhash.near_fingerprints(spark.createDataFrame([(x,) for x in signed], "p long"), most).collect()
        wanted = {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= most}
        assert {frozenset(pair) for pair in found} == wanted


def test_simhash_groups(documents, nothing):
    rows = {r.doc_id: r for r in simhash.simhash_groups(documents).collect()}
    words = prose(1, 60).encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert rows[3].fingerprint == f"{bits:016x}" and rows[4].component_id == 3
    assert [rows[k].component_id for k in (0, 1, 2)] == [0, 0, 0] and rows[0].fingerprint == "0" * 16
    assert simhash.simhash_groups(nothing).count() == 0
    assert simhash.without_near_copies(documents).columns == documents.columns


def test_suffix_array_and_common_prefixes():
    draw = np.random.default_rng(3)
    for _ in range(60):
        text = np.append(np.tile(draw.integers(1, draw.integers(2, 6), draw.integers(1, 25)), draw.integers(1, 4)), 0)
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        shared = common_prefixes(text, order, np.arange(len(text))[::-1].copy())
        for before, at in zip(order, order[1:]):
            pairs = zip(text[before:-1], text[at:-1])
            assert shared[at] == next((n for n, (a, b) in enumerate(pairs) if a != b), min(len(text) - 1 - before, len(text) - 1 - at))


def test_repeated_passages(documents, nothing):
    length = 100
    texts = {r.doc_id: (r.text or "").encode() for r in documents.collect()}
    times = Counter(text[i : i + length] for text in texts.values() for i in range(len(text) - length + 1))
    for row in repeats.repeats_digest(documents, length).collect():
        text = texts[row.doc_id]
        gone = {k for i in range(len(text) - length + 1) if times[text[i : i + length]] > 1 for k in range(i, i + length)}
        kept = bytes(byte for k, byte in enumerate(text) if k not in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), len(gone), sum(k - 1 not in gone for k in gone))
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert repeats.repeats_digest(nothing).count() == 0


def test_lines_that_differ_from_their_head_meet_every_similar_line(spark):
    """Made-up shingle sets: edits of one head, and sets that share a part of it."""
    draw = random.Random(8)
    head = set(range(1, 41))
    edits = [set(draw.sample(sorted(head), 40 - k)) | {draw.randrange(100, 160) for _ in range(k)} for k in range(12) for _ in range(12)]
    parts = [set(range(1, 12)) | {draw.randrange(200, 230) for _ in range(25)} for _ in range(40)]
    again = [x - {draw.choice(sorted(x))} | {draw.randrange(400, 420)} for x in edits + parts for _ in range(2)]
    sets = edits + parts + again + [{1}, {2}, {1, 2}, {300}, {300, 301, 302, 303}, {300, 301, 302, 303, 304}]
    alike = lambda x, y: 10 * len(x & y) >= 8 * len(x | y)
    rows = [(k, -1, alike(x, head), len(x), sorted(x - head) + sorted(head - x)) for k, x in enumerate(sets)]
    tried = spark.createDataFrame(rows, "a long, b long, similar boolean, size int, difference array<long>")
    found = [{(r.b, r.a) for r in line_dedup.sharing_differences(tried, 0.8, *most).collect()} for most in ((), (0,))]
    wanted = {(i, j) for j, y in enumerate(sets) for i, x in enumerate(sets[:j]) if alike(x, y) and not (alike(x, head) and alike(y, head))}
    assert len(wanted) > 200 and all(wanted <= met for met in found)


def test_stored_rows_leave_no_shuffle_files(spark):
    folder = os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", "/tmp")
    files = lambda: set(glob.glob(os.path.join(folder, "**", "shuffle_*.data"), recursive=True))
    counts = lambda: spark.range(1000).groupBy(F.col("id") % 7).count()
    before = files()
    counts().write.format("noop").mode("overwrite").save()
    assert (plain := files()) > before
    rows = stored(counts())
    for _ in range(50):
        if files() <= plain:
            break
        time.sleep(0.1)
    assert files() <= plain and rows.count() == 7
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"


def test_near_duplicate_lines(spark, nothing):
    line = prose(7, 40)
    texts = [f"{line}\n\nown one", f"  {line.upper()}\nown two", line.replace("river", "rivers", 1) + "!", None, "", "own one"]
    rows = spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)], "doc_id long, text string, at int")
    left = line_dedup.without_repeated_lines(rows)
    assert [r.text for r in left.orderBy("doc_id").collect()] == [texts[0], "own two", "", None, "", ""]
    assert left.columns == rows.columns and line_dedup.without_repeated_lines(nothing).count() == 0


def test_lines_with_one_character_replaced_are_near_duplicates(spark):
    """Made-up lines, each with a copy that has a typing error, and two links of 24 and 25 characters."""
    draw = random.Random(4)
    lines = [prose(5000 + k, draw.randrange(8, 18)) for k in range(300)]
    places = [draw.randrange(len(line)) for line in lines]
    edited = [line[:at] + "#" + line[at + 1 :] for line, at in zip(lines, places)]
    runs = lambda line: {line[i : i + 5] for i in range(len(line) - 4)}
    near = {k for k, (x, y) in enumerate(zip(lines, edited)) if 10 * len(runs(x) & runs(y)) >= 8 * len(runs(x) | runs(y))}
    links = ["see http://a.example/abcdefg for more about it", "see http://a.example/abcdefgh for more about it"]
    rows = spark.createDataFrame(list(enumerate(lines + edited + links)), "doc_id long, text string")
    left = {r.doc_id for r in line_dedup.without_repeated_lines(rows).where("text <> ''").collect()}
    assert len(near) > 250 and len(near & {k - 300 for k in left}) <= 0.02 * len(near)
    assert set(range(300)) <= left and 600 in left and 601 not in left


def test_barely_similar_lines_share_a_band(spark):
    """Made-up lines, each with a longer version that has a quarter more runs of five characters."""
    draw = random.Random(6)
    word = lambda length: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(length))
    lines = [word(84) for _ in range(400)]
    rows = [(k, k, 0, line) for k, line in enumerate(lines)] + [(400 + k, k, 1, line + word(20)) for k, line in enumerate(lines)]
    signatures = line_dedup.line_signatures(spark.createDataFrame(rows, "id long, doc_id long, at int, line string")).persist()
    bands = {r.id: set(r.bands) for r in signatures.collect()}
    sharing = {k for k in range(400) if bands[k] & bands[400 + k]}
    assert len(sharing) >= 392
    members = signatures.select("id", F.explode("bands").alias("band"))
    assert {r.a for r in line_dedup.sketched_pairs(members, signatures, 0.8).collect() if r.b == r.a + 400} == sharing


def test_large_groups_of_similar_lines_leave_one(spark):
    """Made-up lines: 150 versions of one that differ in a word, some of them twice, and lines of their own."""
    start = prose(77, 30)
    versions = [f"{start} number {k}" for k in range(150)]
    texts = versions + versions[:20] + [prose(3000 + k, 12) for k in range(20)]
    left = line_dedup.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id for r in left.where("text <> ''").collect()} == {0, *range(170, 190)}


def test_line_groups_match_a_comparison_of_all_pairs(spark):
    """Made-up documents of original lines, edited, equal and blank ones, some with CR LF line ends."""
    draw = random.Random(12)
    base = [prose(900 + k, draw.randrange(3, 14)) for k in range(40)]

    def edited(line):
        for _ in range(draw.choice((0, 0, 1, 1, 2, 5))):
            at = draw.randrange(len(line))
            line = line[:at] + draw.choice("xyz ") + line[at + 1 :]
        return draw.choice(("", "  ", "\t")) + draw.choice((line, line.upper()))

    texts = [draw.choice(("\n", "\r\n")).join(draw.choice(("", "\t", "ok", edited(draw.choice(base)))) for _ in range(9)) for _ in range(60)]
    plain = [(doc, at, line.lower().strip()) for doc, text in enumerate(texts) for at, line in enumerate(text.split("\n"))]
    runs = {line: {line[i : i + 5] for i in range(len(line) - 4)} for *_, line in plain if line}
    group = {line: line for line in runs}
    for x in runs:
        for y in runs:
            if x < y and runs[x] & runs[y] and 10 * len(runs[x] & runs[y]) >= 8 * len(runs[x] | runs[y]):
                old, new = group[y], group[x]
                group = {line: new if name == old else name for line, name in group.items()}
    seen, kept = set(), set()
    for doc, at, line in plain:
        if not line or group[line] not in seen:
            kept.add((doc, at))
            seen |= {group[line]} if line else set()
    wanted = ["\n".join(line for at, line in enumerate(text.split("\n")) if (doc, at) in kept) for doc, text in enumerate(texts)]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.text for r in found.orderBy("doc_id").collect()] == wanted


def test_packing(documents, nothing):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.packed_pieces(documents, os.path.join(folder, "byte_bpe_50k.tiktoken"), 256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for row in documents.collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.piece)
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids and all(p.length == 256 for p in own[1:])
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert max(filled.values()) <= 256 and len(filled) <= sum(filled.values()) / 256 + 2
    assert packing.packing_digest(nothing, os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


def test_full_bins_close_first():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (5, 6, 7, 4, 5)] == [(0, 0), (1, 0), (2, 0), (1, 6), (0, 5)]


@pytest.mark.parametrize("block_rows", [1000, 3])
def test_linked_vectors(spark, block_rows):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(30, 16))
    vectors = np.concatenate([base, base + draw.normal(size=base.shape) * 0.05, base[:5], base[:5] * 1e200])
    rows = [(k, v.tolist(), int(k % 30 % 2)) for k, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    rows += [(1000 + k, v, 0) for k, v in enumerate(odd)] + [(2000, base[0].tolist(), None), (2001, [1.0, 2.0], 0), (2002, [1.0, 2.0], 0), (2003, [1.0, 2.1], 0)]
    found = pivots.linked_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>, g int"), "vec_id", "v", "g", block_rows=block_rows).collect()
    units = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    group = np.array([row[2] for row in rows[: len(vectors)]])
    links = ((units @ units.T >= 0.98) & (group[:, None] == group)).sum(axis=1) - 1
    got = {r.vec_id: r for r in found}
    assert len(found) == len(rows) and sum(got[k].n_links for k in range(len(vectors))) >= 0.9 * links.sum()
    assert all(got[k].n_links <= links[k] for k in range(len(vectors)))
    assert all((got[k].n_links, got[k].component_id) == (0, k) for k in (1000, 1001, 1002, 1003, 1004, 2000))
    assert all((got[k].n_links, got[k].component_id) == (2, 2001) for k in (2001, 2002, 2003))


def test_vectors_without_pivots_are_all_compared():
    units = np.array([[1.0, 0.0], [0.0, 1.0], [1.0, 0.0]])
    linked = pivots.list_links(units, np.array([[-2, -1]] * 3), -1, 0.98)
    assert np.argwhere(linked).tolist() == [[0, 2], [2, 0]]


def test_budgets_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 100.0), ("b", "z", 100.0)], "d string, s string, capacity double")
    budgets = {r.s: r.budget for r in mixing.leaf_budgets(leaves, ["d", "s"], 100, {}).collect()}
    assert budgets == {"x": 10.0, "y": 40.0, "z": 50.0}
    budgets = {r.s: r.budget for r in mixing.leaf_budgets(leaves, ["d", "s"], 180, {("b",): 3}).collect()}
    assert budgets == {"x": 10.0, "y": 70.0, "z": 100.0}


def test_mixture_takes_whole_epochs_first(documents, nothing):
    tree = {"lang": F.col("lang"), "source": F.col("source")}
    words = mixing.word_count(F.col("text"))
    everything = mixing.mix(documents, tree, words, budget_share=1.0).collect()
    assert {r.doc_id for r in everything if r.n_tokens} == {r.doc_id for r in documents.where(words > 0).collect()}
    twice = Counter(r.doc_id for r in mixing.mix(documents, tree, words, budget_share=2.0, epochs=2).collect())
    assert set(twice.values()) == {2}
    assert mixing.mix(nothing, tree, words, budget_share=1.0).count() == 0


def test_licenses(spark, nothing):
    mit = licenses.LICENSE_TEXTS["MIT"].replace("sublicense", "sub-license")
    texts = [f"Copyright (c) 2020 A. Person\n{mit.upper()}", "prose\nThis work is licenced under the  apache license, version 2.0\nprose", "licensed prose", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.license_scan(rows, licenses.known_licenses(spark)).orderBy("doc_id").collect()
    assert [r.document_license for r in found] == ["MIT", None, None, None, None]
    assert [r.notices for r in found] == [[], ["Apache-2.0"], [], [], []]
    assert licenses.license_scan(nothing, licenses.known_licenses(spark)).count() == 0


def test_whole_licence_files(spark):
    """Files as projects hold them, with made-up owners and lines broken at other places."""
    wrap = lambda text, width: "\n\n".join(textwrap.fill(part, width) for part in text.strip().split("\n\n"))
    owner = "Copyright (c) 2020 A. Person"
    short = {name: licenses.LICENSE_TEXTS[name] for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause")}
    texts = [(name, wrap(text, width)) for name, text in short.items() for width in range(60, 100, 3)]
    texts += [(name, f"{licenses.LICENSE_NAMES[name][0]}\n\n{owner}\n\n{text}") for name, text in texts]
    texts.append(("MIT", f"The MIT License (MIT)\n\n{owner}\n{short['MIT']}"))
    texts += [(name, text) for name, text in licenses.long_texts()]
    rows = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.document_license for r in licenses.license_scan(rows, licenses.known_licenses(spark)).collect()}
    assert [found[k] for k in range(len(texts))] == [name for name, _ in texts]
    assert {"Apache-2.0", "MPL-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "CC0-1.0"} <= set(found.values())


def test_surrogates(spark, nothing):
    # Made-up people, addresses and numbers.
    texts = ["Mr John Smith, jo@a.org, +1 (545) 555-8582", "Mrs Anna Smith +1 545 555-8582 4111 1111 1111 1111 10.20.30.40", "JO@A.ORG", None, "none at all 3.5"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r.text for r in surrogates.with_surrogates(rows, "key").orderBy("doc_id").collect()]
    assert new[3:] == texts[3:] and not any(old in " ".join(new[:3]) for old in ("Smith", "John", "Anna", "a.org", "555-8582", "1111 1111", "10.20.30.40"))
    first, second = new[0].split(), new[1].split()
    assert first[2].strip(",") == second[2] and new[2] == first[3].strip(",")
    digits = lambda words: "".join(c for c in "".join(words) if c.isdigit())
    assert digits(first[4:]) == digits(second[3:6]) and second[0] == "Mrs"
    assert surrogates.with_surrogates(nothing, "key").count() == 0


def test_surrogates_of_national_phones_addresses_and_keys(spark):
    # Made-up numbers, addresses and keys, and plain numbers that look like them.
    private = ["(415) 555-0132", "415-555-0132", "Tel. 030 12345678", "Phone: 0049 30 12345678", "2001:db8:85a3::8a2e:370:7334", "2001:db8:0:1:1:1:1:1", "fe80::1", "api_key = ghp_a1B2c3D4e5F6g7H8", '"token": "abcdefghijklmnopqrst"', "secret=Zk39-aa81_x"]
    plain = ["on 2020-01-02 at 12:30:45", "pages 415-555", "std::vector a::b", "the key: patience", "1,234,567 of 12345678", "version 10.2.30", "ISBN 978-3", "(2019) 300 4000", "token: optional"]
    rows = spark.createDataFrame(list(enumerate([f"see {text} here" for text in private + plain] + ["Tel. 030 12345678 4111 1111 1111 1111"])), "doc_id long, text string")
    new = surrogates.with_surrogates(rows, "key").orderBy("doc_id").collect()
    assert [r.n_replaced for r in new] == [1] * len(private) + [0] * len(plain) + [2]
    secret = ["555-0132", "555-0132", "12345678", "12345678", "85a3", ":1:1:1:1:1", "fe80", "ghp_a1B2", "abcdefgh", "Zk39"]
    assert not [r.text for r, old in zip(new, secret) if old in r.text] and "1111" not in new[-1].text


def test_surrogates_never_run_out(spark):
    # Made-up credentials without letters to redraw, and more short numbers than there are of their length.
    texts = ["password: ********", "password: ####", "пароль password: пароль", "password: ."] + [f"Tel. 3{k:03d}" for k in range(1000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r.text for r in surrogates.with_surrogates(rows, "key").orderBy("doc_id").collect()]
    assert len(set(new)) == len(new) and not set(new) & set(texts)
    assert all(text.startswith("Tel. 3") and text[5:].isdigit() for text in new[4:]) and new[2].startswith("пароль password: ")


def test_every_mention_of_a_person_and_a_number_is_replaced_alike(spark):
    # Made-up people and numbers.
    texts = [
        "Mr John Smith left. John was late, said Smith. Johnny and Smithson stayed. Mrs Joan Smith came; Joan and John SMITH met.",
        "Call +1 (545) 555-8582, (545) 555-8582 or 1-545-555-8582.",
        "Call +49 30 12345678, Tel. 030 12345678 or Tel. 0049 30 12345678.",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    people, american, german = (r.text for r in surrogates.with_surrogates(rows, "key").orderBy("doc_id").collect())
    words = people.replace(".", "").replace(",", "").replace(";", "").split()
    john, smith, joan = words[1], words[2], words[14]
    assert people == texts[0].replace("Johnny", "?").replace("Smithson", "!").replace("John", john).replace("Smith", smith).replace("Joan", joan).replace("SMITH", smith.upper()).replace("?", "Johnny").replace("!", "Smithson")
    assert len({john, smith, joan, "John", "Smith", "Joan"}) == 6
    numbers = re.findall(r"[+(\d][\d ()-]+\d", american)
    assert len({re.sub(r"\D", "", number)[-10:] for number in numbers}) == 1 and "555-8582" not in american and numbers[0].startswith("+1 (")
    numbers = re.findall(r"[+\d][\d ]+\d", german)
    assert len({number[-11:] for number in numbers}) == 1 and "12345678" not in german and [number[:-11] for number in numbers] == ["+49 ", "0", "0049 "]


def test_quality_rules(spark, nothing):
    good = [(k, prose(k, 60 + k), "en", "s") for k in range(300)]
    bad = [(1000, " ".join(w + "###" for w in prose(5, 60).split()), "en", "s"), (1001, "short", "en", None), (1002, "a b c d e f " * 20, None, "s"), (1003, None, None, None)]
    rows = outliers.quality_verdicts(spark.createDataFrame(good + bad, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in rows if not r.kept} == {1000, 1001, 1002, 1003}
    assert {r.doc_id for r in rows if r.base_failed} == {1001, 1002, 1003}
    assert outliers.quality_verdicts(nothing).count() == 0


@pytest.mark.parametrize("varied", [True, False])
def test_a_large_share_of_poor_documents_is_rejected(spark, varied):
    """Made-up documents, two fifths of them full of symbols."""
    draw = random.Random(2)
    good = [(k, prose(k, 60 + k % 90), "en", "s") for k in range(300)]
    poor = [(1000 + k, " ".join(word + "#" * (draw.randrange(1, 6) if varied else 3) for word in prose(k if varied else 0, 60).split()), "en", "s") for k in range(200)]
    kept = {r.doc_id for r in outliers.quality_verdicts(spark.createDataFrame(good + poor, "doc_id long, text string, lang string, source string")).where("kept").collect()}
    assert max(kept) < 1000 and len(kept) >= 290


def test_small_sources_are_judged_within_their_language(spark):
    """Made-up documents; those of one language have no spaces within a sentence."""
    spaced = [(k, prose(k, 80), "en", f"s{k % 10}") for k in range(600)]
    joined = [(1000 + k, " ".join(prose(k * 20 + i, 12).replace(" ", "") for i in range(15)), "th", "large" if k < 110 else f"s{k % 3}") for k in range(150)]
    rows = outliers.quality_verdicts(spark.createDataFrame(spaced + joined, "doc_id long, text string, lang string, source string")).where("kept").collect()
    assert sum(r.doc_id >= 1000 for r in rows) >= 145 and len(rows) >= 730


def test_labels_of_a_site_count_for_its_other_documents(spark):
    """Made-up documents of one kind: whether they are good depends on the site alone."""
    sites = {"good": 1, "bad": 0, "mixed": None}
    texts = [(k, prose(k, 60 + k % 20), site) for k, site in enumerate(list(sites) * 100)] + [(900, prose(900, 70), "unknown")]
    rows = spark.createDataFrame(texts, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(k, k // 3 % 2 if sites[site] is None else sites[site]) for k, _, site in texts[:210]], "doc_id long, quality int")
    judged = {r.doc_id: r.quality for r in classifier.site_quality(rows, labels, F.col("source"), F.lit(None)).collect()}
    held_out = lambda name: [judged[k] for k, _, site in texts[210:] if site == name]
    assert min(held_out("good")) > 0.7 and max(held_out("bad")) < 0.3 and 0.2 < sum(held_out("mixed")) / 30 < 0.8
    assert 0.2 < judged[900] < 0.8 and len(judged) == 301


def test_site_quality_on_held_out_documents(spark, nothing):
    texts = [(k, prose(k, 80) if k % 4 else prose(k, 80).upper().replace(" ", "!! "), f"s{k % 3}") for k in range(200)]
    rows = spark.createDataFrame(texts + [(900, None, None), (901, "", "s1")], "doc_id long, text string, source string")
    labels = rows.where("doc_id < 120").select("doc_id", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("quality"))
    judged = {r.doc_id: r.kept for r in classifier.site_quality(rows, labels, F.col("source"), F.lit(None)).collect()}
    assert len(judged) == 202 and sum(judged[k] == (k % 4 > 0) for k in range(120, 200)) >= 78
    unlabelled = classifier.site_quality(rows, labels.limit(0), F.col("source"), F.lit(None))
    assert unlabelled.where("kept").count() == 202
    assert classifier.site_quality(nothing, labels, F.col("source"), F.lit(None)).count() == 0
