"""The text-preparation operators against brute force, round trips and edge cases. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import token_output
from threadlens.llm.decontamination import benchmark_matches, drop_contaminated
from threadlens.llm.exact_dedup import FIELDS, chunk_weights, combine, exact_duplicates, polynomial_fingerprint
from threadlens.llm.language_id import identify_languages
from threadlens.llm.line_dedup import drop_common_lines
from threadlens.llm.mixing import mixture
from threadlens.llm.quality import score_quality
from threadlens.llm.simhash_dedup import fingerprint_of, keep_one_of_each, near_duplicates
from threadlens.llm.token_counts import token_counts
from threadlens.llm.token_files import listed_files, read_token_files, write_token_files
from threadlens.llm.url_filter import filter_urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size string, key string"
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra", "so", "ti") for b in ("dor", "len", "mas", "pik", "tun", "vex")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, rows):
    """``(doc_id, text, source)`` rows with further columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, "en", s, 0, "r", "s", "k") for i, t, s in rows], SCHEMA)


ODD = [
    (1, None, "a"), (2, "", "a"), (3, " \t\n", None), (4, prose(1, 60), "a"), (4, prose(1, 60), "a"), (None, prose(1, 60), "b"),
    (8, "a ▁ b▁ c ▁d e ▁", "c"), (5, prose(2, 30_000), "b"), (6, "  two　 spaces \n\n", "c"), (7, "Été <|endoftext|> </s>", None),
]


@pytest.mark.parametrize("rows", [ODD, []])
def test_every_operator_takes_odd_rows_and_empty_tables(spark, rows):
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(4, 1), (5, 0)], "doc_id long, quality int").filter(F.lit(bool(rows)))
    bench = spark.createDataFrame([(1, None), (2, "short")], "item_id long, text string")
    outs = [exact_duplicates(docs), drop_common_lines(docs), near_duplicates(docs), mixture(docs, [5, 2, 1]), identify_languages(docs), score_quality(docs, labels)]
    assert [o.count() for o in outs] == [len(rows)] * len(outs)
    assert benchmark_matches(docs, bench).count() == 0
    assert drop_contaminated(docs, bench).columns == docs.columns
    assert keep_one_of_each(docs).columns == docs.columns


def test_token_counts_and_files_agree_with_the_libraries(spark, tmp_path):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder, docs = os.environ["TOKENIZER_DIR"], documents(spark, ODD)
    model, tokenizer = (open(os.path.join(folder, n), "rb").read() for n in ("piece_bpe_32k.model", "byte_bpe_50k.json"))
    counter, encoder = SentencePieceProcessor(model_proto=model), Tokenizer.from_buffer(tokenizer)
    got = sorted(r.n_tokens for r in token_counts(docs, model).collect())
    assert got == sorted(len(counter.encode(t or "")) for _, t, _ in ODD)

    files = write_token_files(docs, str(tmp_path / "ids"), tokenizer)
    read = read_token_files(files).collect()
    ids = sorted(np.frombuffer(r.ids, "<u4").tolist() for r in read)
    assert ids == sorted(encoder.encode(t or "", add_special_tokens=False).ids + [0] for _, t, _ in ODD)
    assert {r.doc_id for r in read_token_files(files, [5, 7]).collect()} == {5, 7}
    # A failed task's leftover, made up here, changes nothing: the stored list says which files count.
    (tmp_path / "ids" / "part-000000-leftover.ids.zst").write_bytes(b"cut off")
    assert sorted(map(tuple, read_token_files(listed_files(spark, str(tmp_path / "ids"))).collect()), key=repr) == sorted(map(tuple, read), key=repr)


def test_fingerprints_combine_and_collisions_are_told_apart(spark):
    weights, data = chunk_weights(), prose(3, 5000).encode()
    left, right = data[:7000], data[7000:]

    def values(b):
        raw = polynomial_fingerprint(b, weights)
        return [int.from_bytes(raw[i : i + 4], "big") for i in range(4, len(raw), 4)]

    joined = [combine(a, b, len(right), f) for a, b, f in zip(values(left), values(right), FIELDS)]
    assert joined == values(data)

    # A field of two elements makes most texts of one length collide.
    docs = documents(spark, [(i, f"text {i % 7}", "a") for i in range(40)])
    got = {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in exact_duplicates(docs, fields=((2, 1),)).collect()}
    for i in range(40):
        same = [j for j in range(40) if j % 7 == i % 7]
        assert got[i] == (same[0], len(same), hashlib.sha256(f"text{i % 7}".encode()).hexdigest())


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "same  text", "a"), (1, "same  text", "a"), (1, "same text", "a"), (2, "same text", "b"), (None, "x", "a"), (None, "x", "a"), (3, "y", "a")]
    got = exact_duplicates(documents(spark, rows)).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 2, False), (0, 2, True), (1, 4, False), (1, 4, False), (1, 4, False), (1, 4, True), (3, 1, True)]


def test_items_that_share_a_passage_are_told_apart(spark):
    # Made-up items of one length with the same first half: only the ones whose whole text is there match.
    half = prose(500, 15)
    items = [f"{half} {prose(501 + i, 15)}" for i in range(60)]
    docs = documents(spark, [(i, f"{prose(900 + i, 20)} {items[i]} {prose(950 + i, 20)}", "a") for i in range(0, 60, 7)])
    got = benchmark_matches(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.similarity) for r in got} == {(i, i, 1.0) for i in range(0, 60, 7)}


def test_common_lines_go_and_others_keep_their_order(spark):
    docs = documents(spark, [(i, f"own {i}\n Shared LINE \nlast {i}\n\nshared line", "a") for i in range(10)] + [(99, "shared line", "a")])
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_common_lines(docs, 11).collect()}
    assert got[3] == ("own 3\nlast 3\n", 5, 2) and got[99] == ("", 1, 1)
    assert drop_common_lines(docs, 12).filter("n_dropped > 0").count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rnd, rows = random.Random(5), []
    for group in range(12):
        words = prose(group, 250).split()
        for _ in range(25):
            copy = list(words)
            copy[rnd.randrange(250)] = rnd.choice(WORDS)
            rows.append((len(rows), " ".join(copy), "a"))
    prints = np.array([fingerprint_of(t, 4) for _, t, _ in rows]).view(np.uint64)
    links = [np.flatnonzero(np.bitwise_count(prints ^ p) <= 4) for p in prints]
    label = list(range(len(rows)))
    while (new := [min(label[j] for j in near) for near in links]) != label:
        label = new
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, rows)).collect()}
    assert got == dict(enumerate(label))


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark):
    one, two, three = prose(1, 80), prose(2, 80), prose(3, 80)
    rows = [(1, one, "a"), (1, one, "a"), (2, one, "a"), (2, two, "a"), (None, two, "a"), (None, three, "a"), (None, three, "b")]
    got = keep_one_of_each(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted([(1, one), (2, two), (0, three)])


def test_benchmark_passages_are_found_and_others_left(spark):
    item = prose(77, 60)
    edited = item.split()
    edited[2] = "changed"
    bench = spark.createDataFrame([(1, item), (2, prose(78, 20))], "item_id long, text string")
    rows = [(1, f"{prose(1, 50)} {item.upper()}! {prose(2, 50)}", "a"), (2, f"{prose(3, 9)} {' '.join(edited)} {prose(4, 9)}", "a"), (3, prose(5, 300), "a")]
    docs = documents(spark, rows)
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, bench).collect()} == {(1, 1), (2, 1)}
    assert [r.doc_id for r in drop_contaminated(docs, bench).collect()] == [3]


def test_benchmark_passages_with_a_repeated_word_are_found(spark):
    # Made-up passages: in one of each pair, a single word fills the last tenth.
    whole = [prose(100 + i, 200) for i in range(6)]
    filled = [" ".join(w.split()[:180] + ["filler"] * 20) for w in whole]
    bench = spark.createDataFrame(list(enumerate(whole[:3] + filled[3:])), "item_id long, text string")
    docs = documents(spark, [(i, f"{prose(i, 30)} {t} {prose(50 + i, 30)}", "a") for i, t in enumerate(filled[:3] + whole[3:])])
    got = {(r.doc_id, r.item_id): r.similarity for r in benchmark_matches(docs, bench).collect()}
    assert set(got) == {(i, i) for i in range(6)}
    assert all(0.8 <= s < 0.85 for s in got.values())


def test_short_and_unspaced_benchmark_items_are_found(spark):
    bench = spark.createDataFrame([(1, "Name a colour."), (2, "水在什么温度下会结冰？"), (3, "น้ำเดือดที่อุณหภูมิเท่าใด")], "item_id long, text string")
    texts = ["name a  colour", "Name a colour and a shape for it", "请回答：水在什么温度下会结冰？谢谢", "ตอบ น้ำเดือดที่อุณหภูมิเท่าใด ครับ", "name", "水在"]
    docs = documents(spark, [(i, t, "a") for i, t in enumerate(texts)])
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, bench).collect()} == {(0, 1), (2, 2), (3, 3)}


def test_token_files_of_the_corpus_keep_the_mixed_order(spark, tmp_path):
    ids = random.Random(9).choices(range(40), k=100)
    documents(spark, [(i, prose(i, 20), "a") for i in ids]).write.parquet(str(tmp_path / "mixed"))
    found = token_output(spark, spark.read.parquet(str(tmp_path / "mixed")), "").orderBy("start").collect()
    assert [r.doc_id for r in found] == ids


def test_mixture_meets_targets_with_many_shards(spark):
    docs = documents(spark, [(i, prose(i, 5 + i % 90), "abcd"[min(3, i % 7)]) for i in range(3000)])
    got = mixture(docs, [5, 2, 1], shard_words=5000).collect()
    taken, target, size = {}, {}, {}
    for r in got:
        key = r.source_size
        taken[key] = taken.get(key, 0) + r.taken
        target[key], size[key] = r.target, key
        assert r.taken <= 3 * r["size"] and r.taken == r["size"] * len(r.shards)
    assert all(abs(taken[k] - target[k]) <= 0.005 * target[k] for k in taken)
    assert abs(sum(target.values()) - sum(size.values())) < 1e-3 * sum(size.values())
    assert len({s for r in got for s in r.shards}) == 32


def test_url_rules(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    urls = ["http://a.Example.com/en/x?y#z", "https://www.example.com/en/", "http://b.com/", "http://mycom/", None, "no host", "http://x.org?q=/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in filter_urls(pages, rules).collect()}
    assert [got[i].rule for i in range(7)] == ["example.com/en/", "www.example.com/en/", "com/", None, None, None, None]
    assert (got[0].host, got[0].path, got[0].verdict) == ("a.example.com", "/en/x", "block")
    assert (got[4].host, got[5].path) == ("", "") and {r.verdict for r in got.values()} <= {"allow", "block"}


@pytest.mark.parametrize("column", ["lang", "quality"])
def test_held_out_accuracy(spark, column):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    if column == "lang":
        right = identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").select("held_out", F.expr("lang = lang_pred").alias("ok"))
    else:
        right = score_quality(docs, labels).join(labels, "doc_id").select("held_out", F.expr("quality = predicted").alias("ok"))
    assert right.filter("held_out").agg(F.avg(F.col("ok").cast("double"))).first()[0] > 0.95
