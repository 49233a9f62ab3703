"""Small checks of the corpus operators against brute force; all texts are made up."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeetl.llm import (
    decontamination, jaccard, language_model, line_templates, mixing, nearest, quality, repeats, sharding, toxicity,
)

SEED = np.random.default_rng(5)
WORDS = ["".join(SEED.choice(list("abcdeimnorst"), SEED.integers(2, 8))) for _ in range(600)]


def prose(n: int) -> str:
    return " ".join(SEED.choice(WORDS, n)) + "."


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Ordinary texts with exact and near copies, repeats, and odd rows."""
    base = [prose(120) for _ in range(25)]
    near = base[0].split()
    near[60] = "changed"
    rows = [*base, " ".join(near), base[1], base[1], base[2][:500] + prose(30), "abc " * 300, "", " \n ", "one", "One", None, "é ü " * 50]
    return [*enumerate(rows), (3, base[3]), (None, base[4])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators also use."""
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    return frame.withColumns({c: F.lit("x") for c in ("row", "key", "score", "size", "epoch", "shard", "keep", "node", "lang", "source")})


def tokens(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def test_suffix_order_equals_sorting():
    for n in [*range(30), 400]:
        symbols = SEED.integers(1, 3, n)
        assert repeats.suffix_order(symbols).tolist() == sorted(range(n), key=lambda i: symbols[i:].tolist())


@pytest.mark.parametrize("name_bytes", [repeats.NAME_BYTES, 900, 0])
def test_repeats_equal_brute_force(docs, texts, monkeypatch, name_bytes):
    monkeypatch.setattr(repeats, "NAME_BYTES", name_bytes)
    raw = [(t or "").encode() for _, t in texts]
    seen: dict[bytes, int] = {}
    for b in raw:
        for i in range(len(b) - 399):
            seen[b[i : i + 400]] = seen.get(b[i : i + 400], 0) + 1
    expected = []
    for b in raw:
        covered = np.zeros(len(b), bool)
        for i in range(len(b) - 399):
            if seen[b[i : i + 400]] > 1:
                covered[i : i + 400] = True
        expected.append((len(b), hashlib.sha256(np.frombuffer(b, np.uint8)[~covered].tobytes()).hexdigest()))
    found = repeats.remove_repeats(docs).select("n_bytes", F.sha2("kept", 256)).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_passage_shared_by_many_texts_stays_out_of_the_suffix_arrays(spark, monkeypatch):
    shared = prose(120)[:350]
    rows = [(i, f"{prose(90)} {shared} {prose(90)}") for i in range(40)]
    frame = spark.createDataFrame([*rows, (40, rows[0][1][200:900])], "doc_id long, text string")
    marked = []
    table = repeats.membership_table
    monkeypatch.setattr(repeats, "NAME_BYTES", 4000)
    monkeypatch.setattr(repeats, "membership_table", lambda names: marked.append(names.count()) or table(names))
    found = {r.doc_id: [tuple(x) for x in r.removed] for r in repeats.remove_repeats(frame).collect()}
    assert found == {i: [] for i in range(1, 40)} | {0: [(200, 900)], 40: [(0, 700)]}
    _, _, n_large, *_ = marked
    assert n_large > 0


def test_components_equal_brute_force(docs, texts):
    sets = []
    for _, text in texts:
        w = tokens(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = jaccard.similar_texts(docs.select(F.monotonically_increasing_id().alias("id"), F.xxhash64("text").alias("key"), "text"))
    found = found.toPandas().sort_values("id", ignore_index=True)
    assert found["n_shingles"].tolist() == [len(s) for s in sets]
    groups = found.reset_index().groupby("component")["index"].apply(tuple)
    expected: dict[int, list[int]] = {}
    for i, r in enumerate(root):
        if sets[i]:
            expected.setdefault(r, []).append(i)
    assert sorted(groups) == sorted(map(tuple, expected.values()))
    kept = jaccard.keep_one_of_each(docs, "doc_id")
    assert kept.columns == docs.columns
    assert kept.count() == len(expected) + sum(not s for s in sets)


def test_word_probabilities_equal_brute_force(docs, texts):
    learns = [i is not None and zlib.crc32(str(i).encode()) % 5 != 1 for i, _ in texts]
    counts: dict[str, int] = {}
    for (_, text), use in zip(texts, learns):
        for w in [*tokens(text), "\n"] if use else []:
            counts[w] = counts.get(w, 0) + 1
    total, kinds = sum(counts.values()), len(counts)
    expected = []
    for _, text in texts:
        chances = [(counts.get(w, 0) + 0.5) / (total + 0.5 * (kinds + 1)) for w in [*tokens(text), "\n"]]
        expected.append((len(chances), round(float(np.log10(chances).sum()), 4)))
    learning = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1
    found = language_model.score_texts(docs, learning).collect()
    assert sorted((r.n_tokens, round(r.base_score, 4)) for r in found) == sorted(expected)
    assert {r.train_tokens for r in found} == {total}
    assert all(r.score < 0 for r in found)


def test_many_parts_give_the_same_scores_from_few_rows(spark, monkeypatch):
    chosen = np.random.default_rng(8).choice(WORDS, (400, 50))
    frame = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(chosen)], "doc_id long, text string").coalesce(1)
    stored, materialize = {}, language_model.materialize

    def counting(df, name):
        result = materialize(df, name)
        stored[name] = result.count()
        return result

    monkeypatch.setattr(language_model, "materialize", counting)
    found = []
    for size in (language_model.PART_BYTES, 4000):
        monkeypatch.setattr(language_model, "PART_BYTES", size)
        found.append(language_model.score_texts(frame, F.col("doc_id") % 5 != 1).drop("text").orderBy("doc_id").toPandas().to_numpy())
    assert np.allclose(*found, rtol=1e-9)
    # Parts pass counts on by block of texts, not by text.
    assert stored["word-counts"] < 100


def test_finding_words_takes_little_memory():
    chosen = np.random.default_rng(9).choice(WORDS, (2000, 300))
    texts = pa.array([" ".join(words) for words in chosen])
    language_model._worded(texts, 3)
    tracemalloc.start()
    language_model._worded(texts, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * texts.nbytes


def test_text_probabilities_equal_brute_force(spark):
    """Mixed estimates of every context length, written with dictionaries and loops."""
    rows = [(i, prose(int(n)), i % 4 != 0) for i, n in enumerate(SEED.integers(1, 120, 60))] + [(60, "", False), (61, None, True), (62, "Zz \t zz", False)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, learns boolean")
    held_back = {r.doc_id for r in frame.where("pmod(xxhash64(coalesce(text, '')), 10) = 0").collect()}
    assert any(learns and i in held_back for i, _, learns in rows)

    def strings(text):
        symbols = "".join(w + " " for w in tokens(text)) + "\n"
        return [(symbols[max(0, i - 5) : i].rjust(5, "\0"), s) for i, s in enumerate(symbols)]

    def count(texts):
        return [Counter((c[5 - k :], s) for t in texts for c, s in strings(t)) for k in range(6)]

    def estimate(counts, k, context, symbol):
        seen = contexts[id(counts)][k][context[5 - k :]]
        return counts[k][context[5 - k :], symbol] / max(seen, 1), int(np.ceil(np.log2(seen + 1)))

    main = count([t for i, t, learns in rows if learns and i not in held_back])
    every = count([t for _, t, learns in rows if learns])
    contexts = {}
    for counts in (main, every):
        contexts[id(counts)] = [Counter() for _ in range(6)]
        for k in range(6):
            for (context, _), n in counts[k].items():
                contexts[id(counts)][k][context] += n
    back = [x for i, t, learns in rows if learns and i in held_back for x in strings(t)]
    chance, weights = [1 / 256] * len(back), []
    for k in range(6):
        found = [estimate(main, k, *x) for x in back]
        weight = [0.5] * 64
        for _ in range(30):
            taken, n = [0.5] * 64, [1.0] * 64
            for (share, bucket), rest in zip(found, chance):
                taken[bucket] += weight[bucket] * share / (weight[bucket] * share + (1 - weight[bucket]) * rest)
                n[bucket] += 1
            weight = [t / m for t, m in zip(taken, n)]
        weights.append([0, *(min(w, 0.9999) for w in weight[1:])])
        chance = [weights[k][b] * share + (1 - weights[k][b]) * rest for (share, b), rest in zip(found, chance)]
    scores = {r.doc_id: r.score for r in language_model.score_texts(frame, F.col("learns")).collect()}
    for i, text, _ in rows:
        total = 0.0
        for x in strings(text):
            p = 1 / 256
            for k in range(6):
                share, bucket = estimate(every, k, *x)
                p = weights[k][bucket] * share + (1 - weights[k][bucket]) * p
            total += np.log10(p)
        assert scores[i] == pytest.approx(total, rel=0.005), (i, text)


def test_model_keeps_the_counts_of_all_strings(spark):
    """Two halves of the alphabet, random and alike but for their bytes, with over two million strings together."""
    letters = np.random.default_rng(3).integers(0, 13, (30, 100_000), dtype=np.uint8) + np.repeat(np.uint8([97, 110]), 15)[:, None]
    rows = [(i, x.tobytes().decode(), True) for i, x in enumerate(letters)]
    rows += [(100 + i, text[:5000], False) for i, text, _ in rows]
    frame = spark.createDataFrame(rows, "doc_id long, text string, learns boolean")
    found = language_model.score_texts(frame, F.col("learns")).where("not learns").toPandas()
    first, second = (found[found["doc_id"].between(*ids)]["score"].median() / 5002 for ids in ((100, 114), (115, 129)))
    assert abs(first - second) < 0.01


def test_exact_search_equals_brute_force(spark):
    vectors = SEED.normal(size=(700, 8))
    vectors[5] = vectors[6] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [0.0] * 8), (901, [float("nan")] * 8), (902, [None] * 8)]
    frame = spark.createDataFrame(rows, "id long, v array<double>")
    found = nearest.nearest_neighbours(frame, "v", "id", F.col("id") % 50 == 0, factor=1.0, shard_rows=300).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in range(0, 700, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        expected = np.lexsort((np.arange(700), -score))[:5].tolist()
        assert found[found["query_id"] == q].sort_values("rank")["neighbour_id"].tolist() == expected


def test_capacity_is_the_smallest():
    for _ in range(30):
        sizes = SEED.integers(0, 20, SEED.integers(1, 12))
        capacity = sharding.smallest_capacity(sizes, 3)
        runs = min(max(sizes[:i].sum(), sizes[i:j].sum(), sizes[j:].sum()) for i in range(len(sizes) + 1) for j in range(i, len(sizes) + 1))
        assert capacity == runs
        assert np.bincount(sharding.cut(sizes, 3), sizes).max() <= capacity


def test_shards_keep_groups_and_number_rows(docs):
    placed = sharding.assign_shards(docs, 4, F.col("text"), sharding.text_size("text"), F.col("doc_id")).toPandas()
    assert len(placed) == docs.count()
    assert placed.fillna({"text": "(null)"}).groupby("text")["shard"].nunique().max() == 1
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 1000.0), ("b", "z", 1000.0)], "top string, leaf string, capacity double")
    found = mixing.leaf_budgets(leaves, ["top", "leaf"], {"top": {"a": 3.0, "b": 1.0}}, 400)
    assert {r["leaf"]: round(r["budget"]) for r in found.collect()} == {"x": 10, "y": 290, "z": 100}


def test_mix_takes_the_budget(docs):
    words = mixing.word_count("text")
    drawn = mixing.mix_sources(docs, {"lang": F.col("lang")}, {}, words, F.col("doc_id"), budget=1500, max_epochs=2)
    total = drawn.agg(F.sum(words)).first()[0]
    assert 1500 <= total < 1500 + 310


def test_junk_is_told_from_prose(spark):
    good = [f"The {prose(30)} And the {prose(20)} with of to {prose(10)}" for _ in range(60)]
    bad = [" ".join(w.upper() + "!!" for w in prose(50).split()) for _ in range(15)] + [" ".join(w + "&&&" for w in prose(50).split()) for _ in range(15)]
    frame = spark.createDataFrame([(t, i < 60) for i, t in enumerate([*good, *bad])] + [(None, False), ("", False)], "text string, good boolean")
    found = quality.score_quality(frame).collect()
    assert np.mean([r.keep == r.good for r in found]) > 0.95


def test_toxic_texts_score_higher_on_held_out_rows(spark):
    rows = [(i, prose(40) + (" you stupid idiot " + prose(5)) * (i % 4 == 0), int(i % 4 == 0)) for i in range(240)]
    frame = spark.createDataFrame([*rows, (500, None, None), (501, "", None)], "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(frame, frame, ["doc_id"], F.col("doc_id") % 3 != 1).where("toxic is not null and doc_id % 3 = 1").toPandas()
    assert found[found["toxic"] == 1]["score"].min() > found[found["toxic"] == 0]["score"].max()


def test_recurring_lines_go_and_others_stay(spark):
    rows = [(i, f"{prose(12)}\nPage {i} of the great town gazette\n{prose(9)}") for i in range(8)] + [(20, None), (21, "")]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = {r.doc_id: r.text for r in found}
    assert all(kept[i] == "\n".join(t.split("\n")[::2]) for i, t in rows[:8])
    assert kept[20] is None and kept[21] == ""


def test_edited_benchmark_items_are_found(spark):
    items = [(i, prose(30)) for i in range(5)] + [(8, None), (9, "")]
    edited = items[0][1].split()
    edited[4], edited[17] = "other", "words"
    rows = [(0, f"{prose(50)} {' '.join(edited)} {prose(50)}"), (1, f"{prose(40)} {items[1][1].upper()}"), (2, prose(200)), (3, None)]
    docs, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_items(docs.withColumn("key", F.col("doc_id")), bench).collect()
    assert {(r.key, r.item_id) for r in found} == {(0, 0), (1, 1)}
    assert {(r.first_word, r.last_word) for r in found if r.key == 0} == {(50, 79)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()} == {2, 3}


def test_heavily_edited_items_are_found_beside_exact_copies(spark):
    items = [(i, prose(30)) for i in range(4)] + [(7, "lonesome")]
    split = [t.split() for _, t in items]
    edited = [
        " ".join("changed" if k % 3 == 2 else w for k, w in enumerate(split[0])),
        " added ".join(split[1]),
        " ".join(w for k, w in enumerate(split[2]) if k % 4),
        " two added ".join(" ".join(split[3][k : k + 3]) for k in range(0, 30, 3)),
        "Lonesome!",
    ]
    exact = [(i, f"{prose(20)} {t}") for i, t in items]
    rows = [*exact, *((10 + i, f"{prose(60)} {t} {prose(60)}") for (i, _), t in zip(items, edited))]
    docs, bench = spark.createDataFrame(rows, "key long, text string"), spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = decontamination.find_items(docs, bench).collect()
    assert sorted((r.key, r.item_id) for r in found) == sorted((k + i, i) for i, _ in items for k in (0, 10))


@pytest.mark.parametrize("apply", [
    lambda d: repeats.remove_repeats(d),
    lambda d: quality.score_quality(d),
    lambda d: jaccard.keep_one_of_each(d, "doc_id"),
    lambda d: language_model.score_texts(d, F.lit(True)),
    lambda d: sharding.assign_shards(d, 4, F.col("text"), sharding.text_size("text"), F.col("doc_id")),
    lambda d: mixing.mix_sources(d, {"lang": F.col("lang")}, {}, mixing.word_count("text"), F.col("doc_id")),
    lambda d: line_templates.drop_recurring_lines(d),
    lambda d: toxicity.score_toxicity(d, d.select("doc_id", F.lit(1).alias("toxic")), ["doc_id"], F.lit(True)),
    lambda d: decontamination.drop_contaminated(d, d.select(F.col("doc_id").alias("item_id"), "text")),
])
def test_empty_tables_give_empty_results(docs, apply):
    assert apply(docs.where("false")).count() == 0
