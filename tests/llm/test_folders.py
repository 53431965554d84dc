"""Jobs over a folder's documents against plain Python versions, and the whole corpus pipeline."""

import collections
import hashlib
import os
import re
import zlib

import corpus_pipeline
import numpy as np
import pytest
from tokenizers import Tokenizer

from meterflow.llm import content_sort, license_scan, line_chunks, near_duplicates, packing, quality_rules, secret_scan

SPACES = " \t\n\v\f\r"
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def folder(spark, data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_licenses(spark, folder, texts):
    for r in license_scan.licenses_of_documents(spark, folder).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[r.doc_id].translate(LOWER))
        hits = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        places = [k for k, _ in hits]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(hits), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in hits})) and {label for _, label in hits} <= set(r.labels.split(","))


def test_quality_rules(spark, folder, texts):
    for r in quality_rules.judged_documents(spark, folder).collect():
        text, words = texts[r.doc_id], words_of(texts[r.doc_id])
        seen, grams = set(), collections.Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if grams[tuple(words[k : k + 8])] > 1 for j in range(8)}
        repeated = sum(1 for line in text.split("\n") if line.strip(SPACES) and (line in seen or seen.add(line)))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_secrets(spark, folder, texts):
    kinds = {"assign": (r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8), "access": (r"(AKIA[A-Z0-9]+)", 1, 16), "hex": (r"([0-9a-f]+)", 1, 32)}
    for r in secret_scan.secrets_of_documents(spark, folder).collect():
        found = []
        for n, (kind, (pattern, group, least)) in enumerate(kinds.items()):
            own = [m for m in re.finditer(pattern, texts[r.doc_id], re.IGNORECASE | re.ASCII if kind == "assign" else 0) if len(m[group]) >= least]
            assert getattr(r, f"n_{kind}") == len(own)
            found += [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for m in own]
        listed = [text for *_, text in sorted(found)]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest() and set(listed) <= set(r.spans.split(",")) | {""}


def test_near_and_exact_duplicates(spark, folder, texts):
    sets = {}
    for key, text in texts.items():
        words = words_of(text.translate(LOWER))
        sets[key] = {tuple(words[k : k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())
    label = {key: key for key in texts}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    rows = near_duplicates.near_duplicate_documents(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {key: (len(sets[key]), label[key], label[key] == key) for key in texts}
    groups = collections.defaultdict(list)
    for key, text in texts.items():
        groups[text].append(key)
    rows = content_sort.exact_duplicates(spark, folder).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == {
        key: (max(own), len(own), key == max(own), hashlib.sha256(text.encode()).hexdigest()) for text, own in groups.items() for key in own}


def test_packed_documents(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    sequences = collections.Counter()
    pieces = collections.defaultdict(list)
    for r in packing.packed_documents(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id] += r.length
    assert max(sequences.values()) <= 4096 and set(pieces) == set(texts)
    for key, own in pieces.items():
        ids, end = np.array([*tokenizer.encode(texts[key], add_special_tokens=False).ids, 2], "<u4"), 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (end, len(ids), zlib.crc32(ids[end : end + r.length].tobytes()))
            end += r.length
        assert end == len(ids)


def test_repeated_passages(spark, folder, texts):
    """Texts only lose whole lines, and no passage of 50 words in lines stays in two documents."""
    rows = {r.doc_id: r.text or "" for r in line_chunks.documents_without_repeated_passages(spark, folder).collect()}
    assert set(rows) == set(texts)
    where = collections.defaultdict(set)
    for key, text in rows.items():
        left, lines = iter(texts[key].split("\n")), text.split("\n")
        assert text == "" or all(line in left for line in lines)
        for first in range(len(lines)):
            words = 0
            for last in range(first, len(lines)):
                words += len(words_of(lines[last]))
                if words >= 50:
                    where["\n".join(lines[first : last + 1])].add(key)
                    break
    assert all(len(keys) == 1 for keys in where.values())


def test_pipeline(spark, folder, data_root, tmp_path):
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["quality classifier", "line dedup", "near-duplicates", "secret scan", "packing"]
    rows = corpus_pipeline.run(spark, folder).collect()
    docs = {r.doc_id for r in rows}
    assert 0.3 * spark.read.parquet(f"{folder}/documents.parquet").count() < len(docs) and {"sequence_id", "offset", "token_ids"} <= set(rows[0].asDict())
    # Nulls, repeated rows, and no rows at all.
    table, labels = (spark.read.parquet(f"{data_root}/odd/{name}.parquet") for name in ("documents", "labels"))
    for name, most in (("odd", 10**9), ("empty", 0)):
        own = table.limit(most).withColumn("digest", table["lang"]).withColumn("score", table["doc_id"])
        own.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert (corpus_pipeline.run(spark, f"{tmp_path}/{name}").count() > 0) == (name == "odd")
