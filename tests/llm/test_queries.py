"""The text queries over whole small tables, compared with plain computations."""

import hashlib
import html
import math
import os
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from reelvec.llm import queries as Q


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return {r["doc_id"]: r["text"] for r in pq.read_table(f"{folder}/documents.parquet").to_pylist()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rows(table, key="doc_id"):
    found = table.collect()
    by_key = {r[key]: r for r in found}
    assert len(by_key) == len(found)
    return by_key


def test_secret_scan(spark, folder, texts):
    patterns = {
        "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    found = rows(Q.secret_scan(spark, folder))
    assert set(found) == set(texts)
    for doc, text in texts.items():
        spans = [(m.start(), n, kind, m.end()) for n, (kind, p) in enumerate(patterns.items())
                 for m in re.finditer(p, text)
                 if len(m[2] if kind == "assign" else m[0]) >= {"assign": 8, "access": 16, "hex": 32}[kind]]
        line = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        r, counts = found[doc], Counter(kind for _, _, kind, _ in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(counts[k] for k in patterns)
        assert r.base_sha256 == sha(line) and set(line.split(",")) <= set(r.spans.split(","))


def test_page_main_text(spark, folder):
    found = rows(Q.page_main_text(spark, folder), "page_id")
    for page in pq.read_table(f"{folder}/pages.parquet").to_pylist():
        article = page["html"].split("<article>")[1].split("</article>")[0]
        want = " ".join(html.unescape(re.sub(r"</?(?:p|h1|br)>", " ", re.sub("</?b>", "", article))).split())
        assert found[page["page_id"]].text == want and found[page["page_id"]].n_chars == len(want)


def test_bpe_round_trip(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc, r in rows(Q.bpe_round_trip(spark, folder)).items():
        ids = library.encode(texts[doc], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(",".join(map(str, ids))))
        assert r.decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False))


def test_perplexity_scores(spark, folder, texts):
    def words(text):
        return [*text.encode().lower().split(), None]

    held_out = {doc: zlib.crc32(str(doc).encode()) % 7 == 2 for doc in texts}
    counts = Counter(w for doc, text in texts.items() if not held_out[doc] for w in words(text))
    total = sum(counts.values())
    found = rows(Q.perplexity_scores(spark, folder))
    for doc, text in texts.items():
        r, own = found[doc], words(text)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[doc], len(own), total)
        assert r.n_known == sum(counts[w] > 0 for w in own)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    unseen = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_simhash_near_duplicates(spark, folder, texts):
    prints = {}
    for doc, text in texts.items():
        words = text.encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0
    found = rows(Q.simhash_near_duplicates(spark, folder))
    assert {doc: r.fingerprint for doc, r in found.items()} == {doc: f"{p:016x}" for doc, p in prints.items()}
    group = {doc: doc for doc in texts}
    for _ in texts:
        after = {a: min(group[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 3) for a in texts}
        if after == group:
            break
        group = after
    assert {doc: r.component_id for doc, r in found.items()} == group


def test_document_fingerprints(spark, folder, texts):
    found, docs = rows(Q.document_fingerprints(spark, folder)), sorted(texts)
    for doc, following in zip(docs, docs[1:] + docs[:1]):
        text, r = texts[doc], found[doc]
        quarter = len(text) // 4
        assert r.n_chars == len(text)
        assert r.edited_sha256 == sha(text[:len(text) - quarter] + texts[following][:quarter])
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
    long = [r for r in found.values() if r.n_chars > 500]
    assert sum(r.near_edited > r.near_next for r in long) > 0.95 * len(long)


def test_corpus_pipeline(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
        docs = corpus_pipeline.materialize(kept, "stage")
    tokens = rows(corpus_pipeline.run(spark, folder))
    assert set(tokens) == {r.doc_id for r in docs.collect()}
    assert all(r.lossless and len(r.ids) == r.n_tokens for r in tokens.values())


def test_document_manifest(spark, folder):
    found = rows(Q.document_manifest(spark, folder))
    table = pq.read_table(f"{folder}/documents.parquet").to_pylist()

    def leaf(row, text):
        values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def grown(nodes):
        """The root of (digest, ids below) nodes; siblings are added to ``proofs``."""
        while len(nodes) > 1:
            runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
            for run in runs:
                for n, (_, ids) in enumerate(run):
                    for i in ids:
                        proofs[i] += "".join(digest for m, (digest, _) in enumerate(run) if m != n)
            nodes = [(sha("".join(d for d, _ in run)), [i for _, ids in run for i in ids]) for run in runs]
        return nodes[0]

    langs = {}
    proofs = {r["doc_id"]: "" for r in table}
    for r in sorted(table, key=lambda r: r["doc_id"]):
        langs.setdefault(r["lang"], []).append((leaf(r, r["text"]), [r["doc_id"]]))
    subroots = {lang: grown(langs[lang]) for lang in sorted(langs, key=lambda x: (x is not None, (x or "").encode()))}
    root, _ = grown([*subroots.values()])
    for r in table:
        f, text = found[r["doc_id"]], r["text"]
        lower = text and re.sub("[A-Z]", lambda m: m[0].lower(), text)
        changed = zlib.crc32(str(r["doc_id"]).encode()) % 3 == 0 and lower != text
        assert (f.leaf, f.subroot, f.root) == (leaf(r, text), subroots[r["lang"]][0], root)
        assert f.proof_sha256 == sha(proofs[r["doc_id"]]) and f.verified == (not changed) == (f.folded_root == root)


def test_token_output(spark, folder, texts):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, start = rows(Q.token_output(spark, folder)), 0
    for doc in sorted(texts):
        ids = [*plain.encode(texts[doc] or "", add_special_tokens=False).ids, 2]
        data = b"".join(i.to_bytes(4, "little") for i in ids)
        assert tuple(found[doc]) == (doc, start, len(ids), zlib.crc32(data))
        start += len(ids)


def test_conversation_prefixes(spark, folder):
    talks = {}
    for r in sorted(pq.read_table(f"{folder}/conversations.parquet").to_pylist(), key=lambda r: r["turn"]):
        talks.setdefault(r["conv_id"], []).append((r["role"] or "", r["text"] or ""))
    nodes, rebuilt = {}, {}
    for c, turns in talks.items():
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = talks.get(c - c % 100, [])[:h] + turns[h:]
        for depth in range(len(rebuilt[c]) + 1):
            nodes.setdefault(tuple(rebuilt[c][:depth]), []).append(c)
    want = []
    for prefix, members in nodes.items():
        below = [p for p in nodes if p[:len(prefix)] == prefix]
        inner = {p[:-1] for p in nodes if p}
        want.append((
            min(members), len(prefix), min(nodes[prefix[:-1]]) if prefix else None, len(members),
            sum(len(p) == len(prefix) + 1 for p in below), sum(p not in inner for p in below),
            sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p),
            sha(",".join(str(c) for c in sorted(members) if len(rebuilt[c]) == len(prefix)))))
    assert sorted(map(tuple, Q.conversation_prefixes(spark, folder).collect()), key=str) == sorted(want, key=str)
