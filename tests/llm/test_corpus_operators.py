"""Corpus operators on small made-up rows, against brute force or an exact round trip."""

from __future__ import annotations

import base64
import gzip
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.llm import near_duplicates as module
from claimlens.llm import recurrent
from claimlens.llm.decontamination import find_passages, normalised, remove_passages
from claimlens.llm.language import fit_language_model, identify_languages
from claimlens.llm.licences import find_licences
from claimlens.llm.line_quality import clean_lines
from claimlens.llm.mixing import mix_sources, mixed_documents, mixed_texts
from claimlens.llm.near_duplicates import near_duplicates, without_near_duplicates
from claimlens.llm.page_text import extract_main_text
from claimlens.llm.sharding import SLOTS, balanced, shard_documents
from claimlens.llm.toxicity import fit_toxicity_model, score_toxicity
from claimlens.llm.warc import build_derivatives, decoded_body, digest
from claimlens.session import run_folder
from corpus_pipeline import identify_language

SCHEMA = "doc_id long, text string, lang string, source string, component_id string, shard string"


def words_of(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(count)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: copies near and exact, repeated lines, NULL, empty, blank and very long texts."""
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n\t ", "one", "One\vone", "one one two " * 9, " ".join(words_of(rng, 30_000))]
    for _ in range(12):
        base = words_of(rng, 120)
        texts.append(" ".join(base) + ".")
        for changes in (0, 1, 2, 4, 8, 20):
            copy = list(base)
            for at in rng.sample(range(len(copy)), changes):
                copy[at] = "changed" + str(rng.random())[2:]
            texts.append(" ".join(copy) + ".\n" + copy[0].upper())
    return [(i * 3, t, "en", [None, "a", "b", "c"][i % 4], "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def components_of_all_pairs(texts: dict[int, str | None]) -> tuple[dict[int, int], dict[int, int]]:
    """Component and number of two-word shingles of every text, by comparing all pairs."""

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i : i + 2]) for i in range(max(len(w) - 1, 1))} if w else set()

    sets = {i: shingles(text) for i, text in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * max(len(sets[a] | sets[b]), 1)]
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if component[a] != component[b]:
                component[a] = component[b] = min(component[a], component[b])
                changed = True
    return component, {i: len(s) for i, s in sets.items()}


def test_near_duplicates_match_all_pairs(docs, rows):
    component, sizes = components_of_all_pairs({r[0]: r[1] for r in rows})
    found = {r["doc_id"]: r for r in near_duplicates(docs, width=2).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == component
    assert {i: r["n_shingles"] for i, r in found.items()} == sizes
    assert all(r["kept"] == (i == component[i]) for i, r in found.items())


@pytest.mark.parametrize("block", [300, 1_000_000])
def test_links_apart_from_the_central_copy_are_found(spark, monkeypatch, block):
    """Pairs of copies that are close to each other and too far from the text that all derive from."""
    monkeypatch.setattr(module, "BLOCK_SHINGLES", block)
    rng = random.Random(8)
    base = words_of(rng, 150)
    texts = {}

    def changed(words: list[str], count: int) -> list[str]:
        out = list(words)
        for at in rng.sample(range(len(out)), count):
            out[at] = f"new{rng.random()}"
        return out

    for i in range(0, 120, 3):
        far = changed(base, 12)
        texts |= {i: " ".join(changed(base, 3)), i + 1: " ".join(far), i + 2: " ".join(changed(far, 5))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, width=2).collect()}
    component, _ = components_of_all_pairs(texts)
    assert found == component and len(set(component.values())) > 20


def test_repeated_and_missing_ids_pass_deduplication_and_mixing(spark):
    rng = random.Random(5)
    texts = [" ".join(words_of(rng, 40)) for _ in range(30)]
    once = [(i, t, "a") for i, t in enumerate(texts[:20])] + [(None, t, "a") for t in texts[20:28]]
    once += [(3, texts[28], "a"), (50, "", "a"), (None, None, "a")]
    repeated = [*once, *once[:20], (50, "", "a"), (None, texts[4], "a"), (None, texts[25], "a")]
    docs = spark.createDataFrame(repeated, "doc_id long, text string, source string").repartition(4)
    left = without_near_duplicates(docs)
    assert sorted(map(repr, left.collect())) == sorted(map(repr, spark.createDataFrame(once, docs.schema).collect()))
    # One source has all words, so the mix takes each document once or twice.
    held = [len(r["text"].split()) for r in mixed_documents(left).collect()]
    assert sum(held) == pytest.approx(1.5 * 40 * 29, abs=16 * 8)
    assert {r["text"] for r in mixed_documents(left).collect()} >= {t for t in texts[:29]}


def test_mix_meets_targets_and_texts_hold_the_taken_words(docs):
    mix = mix_sources(docs)
    again = {tuple(r) for r in mix_sources(docs.repartition(3)).collect()}
    taken = mix.collect()
    assert {tuple(r) for r in taken} == again
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in taken)
    targets = {r["source"]: r["target"] for r in taken}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in taken))
    for source, target in targets.items():
        assert sum(r["taken"] for r in taken if r["source"] == source) == pytest.approx(target, rel=0.03)
    texts = mixed_texts(docs, mix)
    assert texts.columns == docs.columns
    held: dict[int, int] = {}
    for r in texts.collect():
        held[r["doc_id"]] = held.get(r["doc_id"], 0) + len(r["text"].split())
    assert held == {r["doc_id"]: r["taken"] for r in taken if r["taken"]}


def test_shards_are_even_and_edits_move_few_slots(spark, docs, rows):
    folder = run_folder(spark, "test-map")
    placed = shard_documents(docs.where("doc_id <> 18"), 4, folder).collect()
    loads = [sum(len((r["text"] or "").encode()) + 8 for r in placed if r["shard"] == s) for s in range(4)]
    assert len(placed) == len(rows) - 1 and max(loads) - min(loads) < 100
    sizes = {slot: 100 + slot % 7 for slot in range(SLOTS)}
    before = balanced(sizes, 10)
    after = balanced(sizes, 11, before)
    moved = [slot for slot in after if after[slot] != before[slot]]
    assert {after[slot] for slot in moved} == {10} and len(moved) < SLOTS / 10


def test_line_quality_counts_match_a_direct_count(docs, rows):
    texts = {r[0]: r[1] or "" for r in rows}
    for r in clean_lines(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]])
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        hit = {i + k for i, w in enumerate(windows) if len(words) < 1000 and windows.count(w) > 1 for k in range(5)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(hit))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(hit) > 20 * len(words))


def test_lines_of_menus_are_removed_and_prose_stays(spark):
    prose = "This is a plain sentence about nothing much at all.\nAnd this is another one."
    menu = "Home | News | Sport | Weather | Contact"
    found = {
        r["doc_id"]: r
        for r in clean_lines(spark.createDataFrame([(1, f"{menu}\n{prose}"), (2, f"{menu}\n" * 5)], "doc_id long, text string")).collect()
    }
    assert found[1]["clean_text"] == prose and found[1]["kept"] and not found[2]["kept"]


def test_benchmark_passages_match_window_search_and_go(spark):
    rng = random.Random(4)
    vocabulary = words_of(rng, 6)
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))) for i in range(12)] + [(90, None), (91, "")]
    texts = [None, "", "Zz! " + items[0][1].upper()] + [" ".join(rng.choices([*vocabulary, "new"], k=60)) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows: dict[tuple, set] = {}
    for name, text in items:
        words = normalised(text)
        for i in range(max(len(words) - 3, min(len(words), 1))):
            windows.setdefault(tuple(words[i : i + 4]), set()).add(str(name))
    for r in find_passages(docs, benchmark, window=4).collect():
        words, hit, names = normalised(texts[r["doc_id"]]), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= owners
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(words), len(hit), sorted(names))
    left = remove_passages(docs, benchmark, window=4, coverage=1.0)
    assert find_passages(left, benchmark, window=4).agg(F.sum("n_hit")).first()[0] == 0


def test_languages_of_held_out_rows(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = fit_language_model(docs.where("doc_id % 3 <> 0"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 34 !!")], "doc_id long, text string")
    assert {r["lang_pred"] for r in identify_languages(odd, model).collect()} == {"und"}
    found = identify_languages(docs.where("doc_id % 3 = 0"), model).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_texts_in_other_languages_go_and_labelled_ones_stay(spark, small_dir):
    """The foreign and encoded texts are made up for the test."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    polish = "Wczoraj wieczorem poszliśmy do kina, żeby zobaczyć nowy film o historii naszego miasta."
    russian = "Вчера вечером мы пошли в кино, чтобы посмотреть новый фильм об истории нашего города."
    encoded = base64.b64encode(random.Random(1).randbytes(300)).decode()
    other = spark.createDataFrame([(-1, polish, None), (-2, russian, None), (-3, encoded, None)], docs.schema)
    left = {r["doc_id"] for r in identify_language(spark, docs.union(other), small_dir).select("doc_id").collect()}
    assert left == {r["doc_id"] for r in docs.where(r"text RLIKE '\\p{L}'").select("doc_id").collect()}


def test_network_gradients_match_differences():
    rng = np.random.default_rng(1)
    p = {k: v.astype(np.float64) for k, v in recurrent.initial(3, 4, rng).items()}
    vectors, real = rng.standard_normal((5, 6, 3)), np.ones((5, 6), bool)
    real[3:, 0] = False
    labels = np.array([0, 1, 0, 1, 1, 0.0])

    def loss():
        z = recurrent.forward(p, recurrent.projected(p, vectors), real)
        return float(np.mean(np.logaddexp(0, z) - labels * z))

    for name, slope in recurrent.gradients(p, vectors, real, labels).items():
        at = (0,) * p[name].ndim
        p[name][at] += 1e-2
        high = loss()
        p[name][at] -= 2e-2
        low = loss()
        p[name][at] += 1e-2
        assert slope[at] == pytest.approx((high - low) / 2e-2, abs=2e-4)


def test_toxic_rows_are_found(spark):
    """The insults are made up for the test."""
    rng = random.Random(6)
    rows = []
    for i in range(400):
        words = words_of(rng, 60)
        if i % 4 == 0:
            words[rng.randrange(60)] = rng.choice(["grubnik", "grubniks", "grubniked"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity_model(docs.where("doc_id < 300"))
    found = {r["doc_id"]: r["score"] for r in score_toxicity(docs.union(spark.createDataFrame([(900, None, 0), (901, "", 0)], docs.schema)), model).collect()}
    assert found[900] == found[901] == 0
    assert np.mean([(found[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)]) > 0.95


def test_page_text_drops_what_a_site_repeats(spark):
    shell = "<html><body><div><span>Site name</span> slogan</div>{}<nav>x</nav><script>var a='</p>'</script>"
    pages = [(i, f"http://h.example/{i}", shell.format(f"<p>Text&nbsp;{i} &amp; more<br>here</p><p>Shared{i}")) for i in range(20)]
    pages += [(50, "http://h.example/a", shell.format("<div>Out</div><article><h1>T</h1><p>a <b>b</b>\n c</article>"))]
    pages += [(51, None, None), (52, "nonsense", "")]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == "Text 3 & more here\n\nShared3"
    assert (found[50], found[51], found[52]) == ("T\n\na b c", "", "")


def test_wrappers_named_like_menus_keep_the_article(spark):
    long = "The story itself goes on for a while here."
    aside = "<div class='sidebar'><p>Links</p></div><div class='comments'><p>" + "I disagree. " * 20 + "</p></div>"
    pages = [
        f"<div class='site has-sidebar'><article><p>{long}</p></article>{aside}</div>",
        f"<form id='aspnetForm'><div><p>{long}</p></div>{aside}</form>",
        f"<div class='no-sidebar'><div>{long}</div></div><form>Search</form>",
        f"<div><p>{long}</p></div><div class='related'><article><p>Read on</p></article></div>{aside}",
        f"<article><p>{long}</p></article><div class='comments'><article><p>{'No! ' * 40}</p></article></div>",
    ]
    docs = spark.createDataFrame([(i, f"http://{i}.example/", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract_main_text(docs).collect()} == dict.fromkeys(range(5), long)


def test_licences_are_told_apart_by_wording(spark):
    lines = {
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "This program is licensed under the GNU General Public License version 2.0.": ["GPL-2.0"],
        "Released under the MIT License.": ["MIT"],
        "She lost her driving licence in May.": [],
        "": [],
    }
    docs = spark.createDataFrame([(i, f"Text.\n{line}") for i, line in enumerate(lines)] + [(9, None)], "doc_id long, text string")
    found = {r["doc_id"]: [n["licence"] for n in r["notices"]] for r in find_licences(docs).collect()}
    assert found == {**dict(enumerate(lines.values())), 9: []}


def test_derived_records_can_be_read_back(spark):
    """The responses are made up for the test."""
    body = zlib.compress("<p>Grüße</p>".encode())
    response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: deflate\r\n\r\n" + body
    rows = [("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", bytearray(response)), (None, None, None, None)]
    made = build_derivatives(spark.createDataFrame(rows, "record_id string, target_uri string, date string, response binary")).collect()
    assert len(made) == 4 and len({r["record_id"] for r in made}) == 4
    text = next(r for r in made if r["record_type"] == "conversion" and r["refers_to"])
    head, _, rest = bytes(text["warc"]).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    assert block.decode() == "Grüße" and rest[len(block) :] == b"\r\n\r\n"
    assert headers["WARC-Refers-To"] == "<urn:uuid:1>" and headers["WARC-Block-Digest"] == digest(block)


def test_bodies_cut_off_or_in_other_codings():
    """The bodies are made up for the test."""
    text = " ".join(words_of(random.Random(2), 20_000))
    whole = gzip.compress(text.encode())

    def decoded(coding: str, body: bytes) -> str:
        return decoded_body([("Content-Type", "text/html"), ("Content-Encoding", coding)], body)

    assert decoded("gzip", whole) == text and decoded("gzip", whole + gzip.compress(b" end")) == text + " end"
    cut = decoded("gzip", whole[: len(whole) * 9 // 10])
    assert text.startswith(cut) and len(cut) > 0.8 * len(text)
    assert decoded("deflate", zlib.compress(text.encode())[2:-4]) == text
    assert decoded("br", b"\x0b\x02\x80hello\x03") == "" and decoded("gzip", b"plain") == ""


def test_operators_take_empty_tables(docs, spark):
    none = docs.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labelled = none.withColumn("toxic", F.lit(1))
    for result in (
        near_duplicates(none),
        mix_sources(none),
        clean_lines(none),
        find_passages(none, benchmark),
        identify_languages(none, fit_language_model(none)),
        score_toxicity(none, fit_toxicity_model(labelled)),
        extract_main_text(pages),
        find_licences(none),
        shard_documents(none, 3, run_folder(spark, "test-map")),
    ):
        assert result.count() == 0
