"""Corpus operators over small hand-made documents, against plain Python."""

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from compare import assert_same_rows
from tracescope.llm import exact_dedup, fixity, html_text, licenses, line_dedup, mixing, packing, quality, simhash, token_counts, tokens

SCHEMA = "doc_id long, text string, source string, n_chars long, kept string, row string, size string, document string"
LONG = "many words follow one another here " * 3000


def documents(spark, texts):
    """Rows with odd ids, a repeated row and columns named like the operators' own."""
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, 0, "x", "y", "z", "d") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:] + [(None, "without an id", "a", 0, "x", "y", "z", "d")], SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    r = random.Random(4)
    base = " ".join(r.choice("alpha beta gamma delta epsilon zeta eta theta".split()) for _ in range(400))
    texts = [None, "", " \n\t", "one", base, base, base + " end", base.replace("alpha beta", "alpha beto", 1), LONG, LONG, "Ünï cödé  two  spaces", "a b"]
    path = str(tmp_path_factory.mktemp("docs"))
    documents(spark, texts).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("doc_id = -1")


def test_exact_copies(docs, empty):
    rows = exact_dedup.find_copies(docs).collect()
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    assert len(rows) == len(texts)
    for r in rows:
        same = [i for i, t in texts if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256]
        assert (r.group_size, r.keep_id) == (len(same), max((i for i in same if i is not None), default=None))
    kept = [r.text_sha256 for r in rows if r.kept]
    assert len(kept) == len(set(kept)) == len({t for _, t in texts})
    assert exact_dedup.find_copies(empty).count() == 0


def test_exact_copies_match_the_sql_statement(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert_same_rows(exact_dedup.exact_copies_query(spark, root), exact_dedup.EXACT_COPIES_SQL, root)


def test_near_copies_match_all_pairs(docs, empty):
    rows = simhash.near_copies(docs).collect()
    prints = {r.fingerprint: {r.fingerprint} for r in rows}
    for _ in prints:
        for a in prints:
            near = {b for b in prints if (int(a, 16) ^ int(b, 16)).bit_count() <= 4}
            prints[a] |= {c for b in near for c in prints[b]}
    for r in rows:
        assert r.component_id == min((x.doc_id for x in rows if x.fingerprint in prints[r.fingerprint] and x.doc_id is not None), default=None)
    assert simhash.without_near_copies(docs).count() == len({frozenset(c) for c in prints.values()})
    assert simhash.without_near_copies(docs).columns == docs.columns
    assert simhash.near_copies(empty).count() == 0


def classes(nodes, linked):
    """The groups that links join, by trying all pairs."""
    groups = {n: {n} for n in nodes}
    for a, b in itertools.combinations(nodes, 2):
        if groups[a] is not groups[b] and linked(a, b):
            groups[a] |= groups[b]
            for n in groups[b]:
                groups[n] = groups[a]
    return {frozenset(g) for g in groups.values()}


def joined(nodes, links):
    pairs = {frozenset(p) for p in links}
    return classes(nodes, lambda a, b: frozenset((a, b)) in pairs)


@pytest.mark.parametrize("distance", [1, 3, 4, 6])
def test_fingerprint_links_join_what_all_pairs_join(spark, distance):
    r = random.Random(distance)
    prints = {0, -1}
    for _ in range(12):
        value = r.getrandbits(64)
        for _ in range(25):
            value ^= sum(1 << b for b in r.sample(range(64), r.randint(1, distance + 2)))
            prints.add(value - (1 << 64) if value >> 63 else value)
    table = spark.createDataFrame([(p, r.randint(1, 3)) for p in prints], "fingerprint long, n long")
    links = [tuple(x) for x in simhash.links(table, distance).collect()]

    def near(a, b):
        return ((a ^ b) & (1 << 64) - 1).bit_count() <= distance

    assert all(near(a, b) for a, b in links) and joined(prints, links) == classes(prints, near)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, c in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != d))
    return row[-1]


def test_line_links_join_what_all_pairs_join(spark):
    r = random.Random(8)
    lines = set()
    for _ in range(8):
        line = "".join(r.choice("ab c") for _ in range(r.randint(20, 30)))
        for _ in range(12):
            for _ in range(r.randint(1, 3)):
                at = r.randint(0, len(line))
                line = line[:at] + r.choice(["", "a", "é"]) + line[at + r.randint(0, 1) :]
            lines.add(line)
    numbers = dict(enumerate(sorted(lines)))
    table = spark.createDataFrame(list(numbers.items()), "line long, chars string")
    links = [(numbers[a], numbers[b]) for a, b in line_dedup.near_lines(table)[0].collect()]
    assert joined(lines, links) == classes(lines, lambda a, b: edits(a, b) <= line_dedup.MAX_EDITS)


def test_packed_ids_are_those_of_the_tokenizer(docs, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [tokens.END_OF_TEXT] for r in docs.collect()}
    pieces = packing.pack(docs).collect()
    sequences = {}
    for p in pieces:
        part = ids[p.doc_id][p.start : p.start + p.length]
        assert len(part) == p.length and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sum(p.length for p in pieces) == sum(len(ids[r.doc_id]) for r in docs.collect())
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048
    assert packing.pack(empty).count() == 0


def test_added_tokens_have_their_own_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode, mark = tokens.encoder(), "<|endoftext|>"
    # Texts made up for this test.
    for text in [mark, f"one {mark} two", f" a{mark}{mark}\n b  c {mark}", f"{mark[:-1]} {mark} {'more words ' * 300}{mark}it's"]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert 50256 in ids and encode.encode(text).tolist() == ids
        assert token_counts.CountTree.of(text, encode).total == len(ids)


def test_license_phrases(spark, empty):
    texts = ["MIT License, mit-license", "the general  public license", "general license", None, licenses.NOTICES["bsd"].replace("binary", "compiled")]
    rows = {r.doc_id: r for r in licenses.license_labels(licenses.scan(documents(spark, texts))).collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels) == (2, 0, 2, "mit")
    assert (rows[1].n_words, rows[1].n_base, rows[1].labels) == (4, 1, "gpl")
    assert (rows[2].n_base, rows[2].first_word, rows[2].labels, rows[2].score) == (0, None, "", 0.0)
    assert rows[3].n_words == 0 and rows[4].labels == "bsd" and 0.8 < rows[4].score < 1
    assert licenses.scan(empty).count() == 0


def test_a_notice_with_parts_in_another_order_is_no_license(spark):
    notice = "one two three four five six seven eight nine ten"
    texts = [notice, "six seven eight nine ten one two three four five", f"zero {notice} zero", notice.replace("five", "five and"), notice.replace("four five", "five four")]
    found = licenses.scan(documents(spark, texts), notices={"made-up": notice}).collect()
    spans = {r.doc_id: [(s.first_word, round(9 * s.coverage)) for s in r.spans] for r in found}
    assert spans == {0: [(0, 9)], 1: [], 2: [(1, 9)], 3: [(0, 8)], 4: [], None: []}


def test_scattered_word_pairs_are_no_license(spark):
    words = licenses.NOTICES["mit"].split()
    scattered = " ".join(f"{a} {b} x{i}" for i, (a, b) in enumerate(zip(words, words[1:])))
    commented = " ".join(w + " rem" * (i % 9 == 8) for i, w in enumerate(words))
    spans = {r.document: r.spans for r in licenses.scan(documents(spark, [scattered, f"one two {commented}"])).selectExpr("doc_id AS document", "spans").collect()}
    assert spans[0] == [] and [(s.label, s.first_word) for s in spans[1]] == [("mit", 2)]


def test_best_labels_are_those_of_all_labellings():
    r = random.Random(1)
    lines = [b"Some plain words stand here.", b"A | B | C", b"!! ## !!", b"42"]
    for _ in range(50):
        model = quality.LineModel(tuple(r.uniform(-3, 3) for _ in range(quality.FEATURES)), r.uniform(0, 2))
        scores = [sum(w * f for w, f in zip(model.weights, quality.line_features(x))) for x in lines]

        def value(labels):
            return sum(s for s, keep in zip(scores, labels) if keep) + model.stay * sum(a == b for a, b in zip(labels, labels[1:]))

        best = max(value([bool(n >> i & 1) for i in range(4)]) for n in range(16))
        assert value(model.decode(lines)) == pytest.approx(best)


def test_quality_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    model = quality.train_on_labels(docs, labels.filter("doc_id % 2 = 0"))
    judged = quality.judge(docs, model).select("document.doc_id", "verdict.*").filter("NOT base_failed").join(labels.filter("doc_id % 2 = 1"), "doc_id")
    right = [r.kept == (r.quality == 1) for r in judged.collect()]
    assert sum(right) / len(right) > 0.95


def test_quality_measures(docs, empty):
    assert quality.measure("a b c a b c\n\na b\na b", quality.LineModel())[:5] == (10, 10, 0, 1, 8)
    assert quality.measure(None, quality.LineModel())[:5] == (0, 0, 0, 0, 0)
    assert quality.good_documents(docs, quality.LineModel()).columns == docs.columns
    assert quality.judge(empty, quality.LineModel()).count() == 0


def test_repeated_lines(spark, tmp_path, empty):
    line = "This line stands in several documents."
    texts = [f"{line}\nFirst text has a line of its own.", f"Short\n{line}\nshort", line.replace("several", "sevral"), None, line.replace("several", "no other")]
    documents(spark, texts).write.parquet(str(tmp_path / "d"))
    rows = line_dedup.without_repeated_lines(spark.read.parquet(str(tmp_path / "d"))).select("document.doc_id", "text", "n_dropped").collect()
    found = {r.doc_id: r.text for r in rows}
    assert found[0] == texts[0] and found[1] == "Short\nshort" and found[2] == "" and found[3] is None
    assert sorted(r.text for r in rows if r.doc_id == 4) == ["", texts[4]]
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_only_lines_near_one_that_stays_go(spark, tmp_path):
    start = "The total for this customer is "
    # A chain of edits that leads away from its start, and lines that differ in their numbers alone.
    words = ["aaaaaa", "bbaaaa", "bbbbaa", "bbbbbb", "bbbbbc"]
    texts = [start + w for w in words] + [f"{start}{n} euros" for n in (10, 11, 12)] + [f"{start}10 Euros", f"{start}aaaaaa"]
    documents(spark, texts).write.parquet(str(tmp_path / "d"))
    rows = line_dedup.without_repeated_lines(spark.read.parquet(str(tmp_path / "d"))).select("document.doc_id", "text", "n_dropped").collect()
    left = [r.doc_id for r in rows if r.doc_id is not None and r.text]
    kept = []
    for i, text in enumerate(texts):
        if not any(line_dedup.same_numbers(text, texts[k]) and edits(text, texts[k]) <= 2 for k in kept):
            kept.append(i)
    assert sorted(left) == kept and len(kept) == 5


def test_short_lines_repeat_only_exactly(spark, tmp_path):
    texts = ["Read more\n{\n\n}\nPage 1", "Read more\n{\n\n}\nPage 2\nRead more", "Read mere\n}\nПодробнее", "Подробнее\nPage 1\n--"]
    documents(spark, texts).write.parquet(str(tmp_path / "d"))
    rows = line_dedup.without_repeated_lines(spark.read.parquet(str(tmp_path / "d"))).select("document.doc_id", "text", "n_dropped").collect()
    found = {(r.doc_id, r.text, r.n_dropped) for r in rows if r.doc_id is not None}
    assert found == {(0, texts[0], 0), (1, "{\n\n}\nPage 2", 2), (2, texts[2], 0), (3, "--", 2)}


@pytest.mark.parametrize("most_blocks", [0, 1, line_dedup.MOST_BLOCKS])
def test_documents_lose_lines_wherever_these_stand(spark, tmp_path, most_blocks):
    """Short documents, some that lose their 64th and 65th line, and several blocks of them."""
    own = [[f"{i} has line {k} alone" for k in range(i % 3 * 40)] for i in range(150)]
    texts = ["\n".join([*lines[:63], "Read more", "Read more", *lines[63:], "Read more"]) for lines in own]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "d"))
    rows = line_dedup.without_repeated_lines(spark.read.parquet(str(tmp_path / "d")), most_blocks=most_blocks).select("document.doc_id", "text", "n_dropped").collect()
    for r in rows:
        left = [*own[r.doc_id][:63], *["Read more"][r.doc_id :], *own[r.doc_id][63:]]
        assert (r.text, r.n_dropped) == ("\n".join(left), 3 - (r.doc_id == 0))
    assert len(rows) == len(texts)


def test_texts_stay_in_place_unless_they_lose_late_lines(spark):
    changed = spark.createDataFrame([(0, [0, 63]), (1, [64]), (70, [5]), ((1 << 33) + 2, [1])], "row long, dropped array<int>")
    marks, moved = line_dedup._marked(changed, line_dedup.MOST_BLOCKS)
    found = {64 * r.block + i: m for r in marks.collect() for i, m in enumerate(r.marks) if m}
    assert found == {0: 1 - (1 << 63), 70: 1 << 5, (1 << 33) + 2: 1 << 1}
    assert [r.row for r in moved.collect()] == [1]


def test_mix_reaches_its_targets(docs, empty):
    assert mixing.water_fill(150, {"a": 3, "b": 1, "c": 2}, {"a": 40, "b": 80, "c": 80}) == {"a": 40, "b": pytest.approx(110 / 3), "c": pytest.approx(220 / 3)}
    rows = mixing.mix(docs).collect()
    assert sum({r.document.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(0 <= r.copies <= 2 for r in rows) and len(rows) == docs.count()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))
    assert mixing.mixed(docs).count() == sum(r.copies for r in rows)
    assert mixing.mix(empty).count() == 0


@pytest.mark.parametrize("epochs", [0.5, 0.9])
def test_mix_reaches_its_target_beside_very_long_documents(spark, epochs):
    texts = [(i, "word " * (30 + i % 40), "a") for i in range(600)] + [(i, "word " * 9000, "a") for i in range(600, 603)]
    table = spark.createDataFrame(texts, "doc_id long, text string, source string")
    for seed in range(4):
        rows = mixing.mix(table, epochs=epochs, seed=seed).select("size", "copies", "target").collect()
        assert abs(sum(r.size * r.copies for r in rows) - rows[0].target) < 30


def test_items_fill_what_is_needed():
    r = np.random.default_rng(2)
    sizes = np.append(r.integers(1, 2000, 5000), [1_000_000, 400_000, 0])
    taken = [(share, mixing.fill(sizes, r.random(len(sizes)), share * sizes.sum())) for share in (0, 0.1, 0.5, 0.97, 1) for _ in range(8)]
    assert all(abs(sizes[t].sum() - share * sizes.sum()) <= 5 for share, t in taken)
    assert {t[5000] for share, t in taken if share == 0.5} == {True, False}


def test_counts_follow_edits():
    encode, r = tokens.encoder(), random.Random(3)
    for text in ["", "  ", LONG[:5000], "a  b c\n d " * 300, "a <|endoftext|> b<|endoftext|>" * 90]:
        tree = token_counts.CountTree.of(text, encode)
        for _ in range(30):
            text = tree.edit(text, r.randint(0, len(text) + 2), r.choice([0, 1, 7, 900]), r.choice(["", " ", "x", "\n two  words ", "more " * 400]))
            assert tree.total == len(encode.encode(text)) and tree.chars[1] == len(text)


def test_audit_finds_damaged_records(spark):
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://h/{i}", None if i == 4 else "<p>text</p>" * i) for i in range(60)], "page_id long, url string, html string")
    records = fixity.archive_records(pages).collect()
    good = spark.createDataFrame(records, "archive string, offset long, record binary")
    bad = [r for r in records if r.offset != records[9].offset]
    bad[0] = (bad[0].archive, bad[0].offset, b"damaged")
    damaged = fixity.damaged_records(fixity.hash_tree(good), fixity.hash_tree(spark.createDataFrame(bad + [("new.warc", 0, b"r")], good.schema)))
    assert sorted(map(tuple, damaged.collect())) == sorted(
        [(records[0].archive, records[0].offset, "changed"), (records[9].archive, records[9].offset, "missing"), ("new.warc", 0, "extra")]
    )
    assert fixity.damaged_records(fixity.hash_tree(good), fixity.hash_tree(good)).count() == 0


def test_main_text_of_pages(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").select("page_id", "html")
    model = html_text.trained_labeller(pages)
    # A page made up for this test.
    page = """<html><head><title>Site</title><body><nav><a href=/>Home</a></nav><article><h1>Title &amp; more</h1><p>First   text.<p>Second <b>text</b>.</article>
    <div class="comments"><p>A reader writes.</p></div><footer>Imprint</footer>"""
    made = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    assert [r.text for r in html_text.main_text(made, model).orderBy("page.page_id").collect()] == ["Title & more\nFirst text.\nSecond text.", "", ""]
    layouts, labels = html_text.training_layouts(["some words of a page."], 100, seed=5)
    right = [a == b for page, known in zip(model.label(layouts), labels) for a, b in zip(page, known)]
    assert sum(right) / len(right) > 0.93
