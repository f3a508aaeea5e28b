import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reelvec.llm import sketches
from reelvec.llm.contamination import benchmark_matches, is_contaminated, load_items
from reelvec.llm.importance import BUCKETS, Resampling, fit_quality, importance, log_ratios, top_k_cutoff

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def normal(text):
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def test_benchmark_matches_equal_brute_force(spark, documents):
    random.seed(1)

    def words(n):
        return [random.choice(["Red", "blue", "é1", "X-y", "the"]) for _ in range(n)]

    items = [(1, " ".join(words(20))), (2, " ".join(words(14))), (10, "blue, the blue. RED"), (3, None), (4, "!!"),
             (None, " ".join(words(15))), (1, " ".join(words(13)))]
    passages = [text.split() for _, text in items if text]
    texts = [" ".join(words(8) + random.choice(passages)[random.randrange(3):] + words(8)) for _ in range(40)]
    texts += [" ".join(words(9)) for _ in range(20)] + [None, "", "?!"]
    table = spark.createDataFrame(items, "item_id long, text string")
    apart = [spark.sparkContext.broadcast([(None if i is None else str(i), t)]) for i, t in items]
    for blocks in (load_items(table, "item_id", "text"), apart):
        found = documents(list(enumerate(texts))).select("text", benchmark_matches("text", blocks).alias("m")).collect()
        for row in found:
            own, hit, keys = normal(row.text), set(), set()
            for item, text in items:
                other = normal(text)
                for at in range(max(1, len(other) - 12) if other else 0):
                    part = other[at:at + 13]
                    for start in range(len(own) - len(part) + 1):
                        if own[start:start + len(part)] == part:
                            hit |= set(range(start, start + len(part)))
                            keys |= {str(item)} if item is not None else set()
            assert (row.m.n_words, row.m.n_hit, row.m["items"]) == (len(own), len(hit), sorted(keys))
            assert sum(len(normal(row.text[s.start:s.end])) for s in row.m.spans) == len(hit)


def test_contaminated_from_one_word_in_twenty(spark):
    rows = spark.createDataFrame([(0, 0), (20, 1), (21, 1), (5, 0)], "n_words long, n_hit long")
    assert [r[0] for r in rows.select(is_contaminated(F.struct("*"))).collect()] == [False, True, False, False]


def test_sketches_estimate_and_merge():
    import pyarrow as pa
    random.seed(2)
    words = [f"w{n}" for n in range(6000)]
    texts = [" ".join(words[:4000]), " ".join(words[2000:]), " ".join(words[:2000]), "few words", "Few  WORDS", "", None]
    a, b, part, few, same, none, null = (s.tobytes() for s in sketches.bottom_hashes(pa.array(texts)))
    assert abs(sketches.resemblance(a, b) - 1 / 3) < 0.15 and few == same and none == null == b""
    assert abs(sketches.containment(part, a) - 1) < 0.25 and abs(sketches.distinct(a) / 4000 - 1) < 0.3
    assert sketches.merged(a, part) == a and sketches.resemblance(a, a) == sketches.resemblance(none, null) == 1
    assert sketches.resemblance(few, none) == 0 and sketches.distinct(few) == 1


def test_next_text_follows_the_order_of_keys(documents):
    random.seed(3)
    keys = random.sample(range(-500, 10_000), 90)
    rows = [(k, f"text {k}") for k in keys]
    table = documents(rows).repartition(5)
    ordered = sorted(keys)
    want = {k: f"text {n}" for k, n in zip(ordered, ordered[1:] + ordered[:1])}
    for block in (1, 7, 4000):
        found = sketches.with_next_text(table, "doc_id", "text", block).collect()
        assert {r.doc_id: r.next_text for r in found} == want and len(found) == len(rows)
    odd = sketches.with_next_text(documents([(None, "n"), (4, None), (4, "b"), (9, "c")]), "doc_id", "text", 1)
    assert sorted((r.text, r.next_text) for r in odd.collect()) == [("", "b"), ("b", "c"), ("c", "n"), ("n", "")]
    assert sketches.with_next_text(documents([(1, "a")]), "doc_id", "text").first().next_text == "a"
    assert sketches.with_next_text(documents([]), "doc_id", "text").count() == 0


def test_cutoff_is_the_kth_largest_with_ties(spark):
    random.seed(4)
    values = [random.choice([random.randrange(-10**12, 10**12), 5, 5, -7]) for _ in range(300)] + [None]
    table = spark.createDataFrame([(v,) for v in values], "v long")
    ordered = sorted((v for v in values if v is not None), reverse=True)
    for k in (1, 2, 77, 150, 300, 999):
        assert top_k_cutoff(table, "v", k) == ordered[min(k, 300) - 1]
    assert top_k_cutoff(table, "v", 0) > ordered[0]


def test_weights_are_mean_log_ratios_of_words_and_pairs(documents):
    random.seed(7)
    texts = [" ".join(random.choice("abcde") for _ in range(random.randrange(1, 9))) for _ in range(60)] + [None, " "]

    def grams(text):
        words = (text or "").split()
        return words + list(zip(words, words[1:]))

    raw, target = Counter(), Counter()
    for n, text in enumerate(texts):
        raw.update(grams(text))
        target.update(grams(text) if n < 20 else ())
    sizes = [sum(c.values()) + BUCKETS / 2 for c in (target, raw)]
    table = documents(list(enumerate(texts)))
    ratios = log_ratios(table, "text", F.col("doc_id") < 20)
    for row in table.select("text", importance("text", ratios).alias("weight")).collect():
        own = [np.log((target[g] + 0.5) / sizes[0]) - np.log((raw[g] + 0.5) / sizes[1]) for g in grams(row.text)]
        assert abs(row.weight - np.mean(own)) < 1e-5 if own else row.weight is None


def test_documents_are_drawn_in_proportion_to_their_importance(spark):
    weights = [0.0, 0.05, -0.05, 0.1]
    draw = Resampling(np.zeros(1), 20, 0, np.zeros(1), 0.0)
    scores = spark.range(80_000).select((F.col("id") % 20_000).alias("draw"), F.floor(F.col("id") / 20_000).alias("doc"), "id")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("doc") + 1).cast("int"))
    first = scores.groupBy("draw").agg(F.max_by("doc", draw.score("id", weight)).alias("doc"))
    found = {r.doc: r["count"] / 20_000 for r in first.groupBy("doc").count().collect()}
    want = np.exp(20 * np.array(weights))
    assert all(abs(found[n] - share) < 0.015 for n, share in enumerate(want / want.sum()))


def test_quality_choice_on_held_out_documents(spark, documents):
    random.seed(5)

    def good():
        return " ".join(random.choice(["we", "go", "home", "and", "eat", "the", "bread"]) for _ in range(60))

    def bad():
        return " ".join(random.choice(["buy$$", "now!!", "win##", "the"]) for _ in range(60))

    texts = [good() if n % 3 else bad() for n in range(600)]
    rows = [(n, t) for n, t in enumerate(texts)] + [(1000, None), (1001, " "), (None, good())]
    labels = spark.createDataFrame([(n, int(n % 3 > 0), 0) for n in range(200)] + [(1, 1, 0), (None, 1, 0), (4, None, 0)],
                                   "doc_id long, quality int, toxic int")
    fitted, weights = fit_quality(documents(rows), labels, "doc_id", "text", keep=1.0)
    found = {r.doc_id: r.chosen for r in weights.withColumn("chosen", fitted.chosen("doc_id", F.col("weight"), F.col("toxicity"))).collect()}
    assert np.mean([found[n] == (n % 3 > 0) for n in range(200, 600)]) > 0.97
    assert not found[1000] and not found[1001]
    fitted, weights = fit_quality(documents(rows[:9]), labels.limit(0), "doc_id", "text")
    assert weights.where(fitted.chosen("doc_id", F.col("weight"), F.col("toxicity"))).count() == 9
    assert fit_quality(documents([]), labels, "doc_id", "text")[1].count() == 0


def test_toxic_words_in_fluent_prose_of_held_out_documents(spark, documents):
    random.seed(6)
    # Prose and insults are made up for this test.
    common = [f"word{n}" for n in range(300)]
    rows = []
    for n in range(800):
        words = random.choices(common, k=200)
        if n % 8 == 0:
            words[random.randrange(200)] = random.choice(["Snotface,", "snotface.", "\"dungbrain\"", "dungbrain!"])
        rows.append((n, " ".join(words)))
    labels = spark.createDataFrame([(n, 1, int(n % 8 == 0)) for n in range(400)], "doc_id long, quality int, toxic int")
    fitted, weights = fit_quality(documents(rows), labels, "doc_id", "text")
    chosen = fitted.chosen("doc_id", F.col("weight"), F.col("toxicity"))
    found = {r.doc_id: r.chosen for r in weights.withColumn("chosen", chosen).collect()}
    assert np.mean([found[n] for n in range(400, 800) if n % 8 == 0]) < 0.05
    assert np.mean([found[n] for n in range(400, 800) if n % 8]) > 0.95
