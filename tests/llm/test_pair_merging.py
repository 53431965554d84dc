"""Own merges against the vocabulary's library, on made-up texts and real tables."""

import hashlib
import os
import random

import numpy as np
import pytest

from meterflow.llm import pair_merging

TEXTS = [None, "", " \n\t ", "Hello, WORLD! it's they'll 12345 x", "aaaaaaaaaaa banana bananabanana", "é\0ß é Å <|x|> <|endoftext|>a<|startoftext|> <|ENDOFTEXT|> \U0001f600 ΣΑΣ İ ﬁ",
         "a b　c d\x85e\x1ff", "nowhitespace" * 3000, "'S 'll ''' a'b'c …。、 ١٢٣ ́ x", "same text", "same text"]


@pytest.fixture(scope="module")
def library():
    tokenizer = pair_merging.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], pair_merging.VOCABULARY))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def compare(library, rows, texts):
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_ids_and_texts_equal_those_of_the_library(spark, library):
    r = random.Random(1)
    letters = "aabbcdeehino rst'.,!?\n\t0189éßΩж中́‍<|>_-ABZ"
    texts = TEXTS + ["".join(r.choices(letters, k=r.randint(1, 200))) for _ in range(400)]
    table = spark.createDataFrame([(n, text, "d", b"i") for n, text in enumerate(texts)], "doc_id long, text string, decoded string, token_ids binary")
    compare(library, pair_merging.decode_texts(pair_merging.encode_texts(table)).collect(), texts)
    assert pair_merging.decode_texts(pair_merging.encode_texts(table.limit(0))).count() == 0


def test_documents_of_a_folder(spark, library, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in pair_merging.encoded_documents(spark, folder).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        digests = (hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest())
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), *digests)


def test_runs_of_new_words_may_be_short(spark, library, monkeypatch):
    monkeypatch.setattr(pair_merging, "RUN_CHARACTERS", 5)
    words = ["one", "twentytwo", "three", "<|endoftext|>"]
    merger = pair_merging.PairMerger(os.path.join(os.environ["TOKENIZER_DIR"], pair_merging.VOCABULARY))
    assert list(merger._encoded(words)) == [library.encode(word, add_special_tokens=False).ids for word in words]
