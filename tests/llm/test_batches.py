"""Tests for executor-side code: batch chunking, tokenization, and unpickling without the library installed."""

import subprocess
import sys

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from prizeledger.llm import batches
from prizeledger.llm.articles import ArticleExtractor
from prizeledger.llm.domains import DomainClassifier
from prizeledger.llm.minhash import MinHash
from prizeledger.llm.toxicity import ToxicityModel


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aé \t\n\x0b\x0c\r\x1c\x85\xa0", max_size=12), max_size=6
    )
)
def test_words_splits_on_ascii_whitespace_only(texts):
    tokens = batches.words(pa.array(["sliced off", *texts], pa.string())[1:])
    actual = zip(
        tokens.owners().tolist(), tokens.vocabulary.take(tokens.ids).to_pylist()
    )
    assert list(actual) == [
        (i, word.decode())
        for i, text in enumerate(texts)
        for word in (text or "").encode().split()
    ]


def test_iter_chunks_preserves_rows_and_limits_chunk_size(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 1000)
    texts = [None] * 20 + ["x" * 5000] + ["short"] * 20
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist() for chunk in batches.iter_chunks([batch[:0], batch])
    ]
    assert sum(chunks, []) == texts and {len(chunk) for chunk in chunks} <= {1, 2, 3, 4}


def test_models_unpickle_without_library_installed():
    pickled_models = cloudpickle.dumps(
        [ToxicityModel, DomainClassifier, MinHash, ArticleExtractor]
    )
    script = "import pickle, sys; sys.modules['prizeledger'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=pickled_models, check=True)
