"""Corpus operators against plain Python that follows their definition word by word, and the pipeline's stages."""

import random
import re
from collections import Counter

import pytest
import xxhash

import corpus_pipeline
from tracescope.llm import fixity, html_text, licenses, mixing, quality, simhash, token_counts, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n_chars long, good int, labelled string, tree string, edits string, page string"


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test, with license phrases, symbols, repeated lines and words, and odd white space."""
    r = random.Random(11)
    parts = "the mit License general public license apache a|b ## word, Word \x0b \n \n\n \t é x 42 it's".split(" ")
    made = [" ".join(r.choice(parts) for _ in range(r.choice([0, 1, 3, 40, 300]))) for _ in range(120)]
    return [None, "", " \n", *made, made[7]]


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("plain") / "documents.parquet")
    rows = [(i, t, [None, "b", "a", "c"][i % 4], len(t or ""), 1, "x", "y", "z", "p") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_fingerprints(docs, texts):
    def plain(text):
        words = WORD.findall(lower(text))
        if not words:
            return 0
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    assert {r.doc_id: r.fingerprint for r in simhash.near_copies(docs).collect()} == {i: f"{plain(t):016x}" for i, t in enumerate(texts)}


def test_license_phrases(docs, texts):
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    found = {r.doc_id: r for r in licenses.license_labels(licenses.scan(docs)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(k, label) for label, p in phrases.items() for k in range(len(words)) if words[k : k + len(p)] == p]
        first, last = (min(places)[0], max(places)[0]) if places else (None, None)
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), first, last)
        assert r.base_labels == ",".join(sorted({label for _, label in places})) and set(r.base_labels.split(",")) <= {"", *r.labels.split(",")}


def test_quality_counts(docs, texts):
    judged = {r.doc_id: r for r in quality.judge(docs, quality.LineModel()).select("document.doc_id", "verdict.*").collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        r = judged[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.kept and r.base_failed)


def test_training_on_labels_beside_clashing_columns(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (3, None)], "doc_id long, quality int")
    assert len(quality.train_on_labels(docs, labels).weights) == quality.FEATURES
    assert quality.train_on_labels(docs.filter("doc_id < 0"), labels) == quality.LineModel()


def test_mix_sizes_and_targets(docs, texts):
    sizes = [len(WORD.findall(t or "")) for t in texts]
    of = Counter()
    for i, n in enumerate(sizes):
        of[[None, "b", "a", "c"][i % 4]] += n
    weights, left, targets = {"a": 3, "b": 1, "c": 2, None: 3}, 1.5 * sum(sizes), {}
    while left > 1e-9 and len(targets) < 4:
        rest = {s: w for s, w in weights.items() if s not in targets}
        full = {s: 2 * of[s] for s, w in rest.items() if left * w / sum(rest.values()) >= 2 * of[s]}
        targets |= full or {s: left * w / sum(rest.values()) for s, w in rest.items()}
        left = 1.5 * sum(sizes) - sum(targets.values())
    for r in mixing.mix(docs).collect():
        source = r.document.source
        assert (r.size, r.source_size, r.target) == (sizes[r.doc_id], of[source], pytest.approx(targets[source]))


def test_recounts_of_odd_rows(spark, docs, texts):
    encode = tokens.encoder()
    counted = token_counts.count_tokens(docs)
    assert {r.document.doc_id: r.n_tokens for r in counted.collect()} == {i: len(encode.encode(t or "")) for i, t in enumerate(texts)}
    edits = [None, [], [(0, 2, "new "), (5, 0, None)], [(10**6, 3, "end")], [(None, None, "start")]]
    rows = [(t, e) for t in (None, "", "some words of a text") for e in edits]
    table = spark.createDataFrame(rows, f"text string, edits {token_counts.EDITS}")
    for r in token_counts.recount(table, tree_col=None).collect():
        assert r.n_tokens == len(encode.encode(r.text)) and r.n_tokens_before == len(encode.encode(r.document.text or ""))
    assert token_counts.recount(table.limit(0), tree_col=None).count() == 0


def test_archives_and_pages_without_rows(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string, page string, text string")
    tree = fixity.hash_tree(fixity.archive_records(none))
    assert tree.count() == 0 and fixity.damaged_records(tree, tree).count() == 0
    assert html_text.main_text(none, html_text.trained_labeller(none)).count() == 0


def test_pages_without_containers_and_with_unknown_names(spark, data_dir):
    model = html_text.trained_labeller(spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").select("page_id", "html"))
    # Pages made up for this test.
    article = "<h1>A title</h1>" + "<p>Some words stand here that belong to the article and go on for a while.</p>" * 3
    want = "\n".join(["A title"] + ["Some words stand here that belong to the article and go on for a while."] * 3)
    pages = {
        f"<html><body>{article}</body></html>": want,
        "<html><body>Just some text in the body of a page.</body></html>": "Just some text in the body of a page.",
        f"<body><nav><a href=/>Home</a></nav><article>{article}</article><section class=replies><p>I liked this one, thanks.</p></section></body>": want,
        f"<body><nav><a href=/>Home</a></nav><article>{article}</article><section class=talkback><p>I liked this one, thanks.</p></section></body>": want,
    }
    table = spark.createDataFrame([(h, "clash") for h in pages], "html string, text string")
    assert {r.page.html: r.text for r in html_text.main_text(table, model).collect()} == pages


def test_pipeline_stages(spark, data_dir):
    """Every stage keeps the documents' columns and takes rows or text away, but never good documents as such."""
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    good = {r.doc_id for r in spark.read.parquet(f"{root}/labels.parquet").filter("quality = 1").collect()}
    stage = dict(corpus_pipeline.STAGES)
    kept = corpus_pipeline.staged(stage["quality rules"](spark, docs, root), "kept")
    assert kept.columns == docs.columns and kept.count() < docs.count()
    assert len(good & {r.doc_id for r in kept.collect()}) > 0.97 * len(good)
    cleaned = corpus_pipeline.staged(stage["line dedup"](spark, kept, root), "cleaned")
    assert cleaned.schema == docs.schema and cleaned.count() == kept.count()
    assert cleaned.filter("n_chars <> length(text)").count() == 0
    assert cleaned.agg({"n_chars": "sum"}).first()[0] < kept.agg({"n_chars": "sum"}).first()[0]
    single = corpus_pipeline.staged(stage["near dedup"](spark, cleaned, root), "single")
    assert single.columns == docs.columns and single.count() == simhash.near_copies(cleaned).filter("kept").count()
    mixed = corpus_pipeline.staged(stage["source mix"](spark, single, root), "mixed")
    assert mixed.columns == docs.columns and mixed.join(single, "doc_id", "left_anti").count() == 0
    packed = stage["packing"](spark, mixed, root)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in mixed.select("doc_id").distinct().collect()}
