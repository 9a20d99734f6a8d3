"""A broadcast tokenizer must work on workers without this package installed and be reused across their tasks."""

import multiprocessing
import os
import random
from concurrent.futures import ProcessPoolExecutor

import pyarrow as pa
import pytest
import tokenizers

from nearloci.llm.encoders import BroadcastTokenizer
from nearloci.llm.queries import TOKENIZER_FILE
from nearloci.llm.token_counts import count_tokens
from nearloci.session import build_session
from tests.llm.corpus import documents, make_prose, tokenizer_path
from tests.lost_tasks import SETTINGS

ROWS = [(1, "a short text"), (2, make_prose(random.Random(1), 500))]


def run_on_one_worker(empty_folder):
    os.chdir(empty_folder)
    os.environ.pop("PYTHONPATH", None)
    with build_session("local[1]", SETTINGS) as spark:
        spark.sparkContext.setLogLevel("OFF")
        tokenizer = BroadcastTokenizer(spark, tokenizer_path(TOKENIZER_FILE))

        def count_uses(batches):
            for _ in batches:
                encoder = tokenizer.encoder()
                encoder.n_uses = getattr(encoder, "n_uses", 0) + 1
                yield pa.record_batch({"n_uses": [encoder.n_uses]})

        use_counts = (
            spark.range(3, numPartitions=3)
            .mapInArrow(count_uses, "n_uses long")
            .collect()
        )
        token_counts = count_tokens(
            documents(spark, ROWS), tokenizer_path(TOKENIZER_FILE), 1000, 128
        ).collect()
    return {
        "uses": [row.n_uses for row in use_counts],
        "counts": {row.doc_id: row.n_tokens for row in token_counts},
    }


@pytest.fixture(scope="module")
def results(tmp_path_factory):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(
            run_on_one_worker, tmp_path_factory.mktemp("worker")
        ).result()


def test_workers_count_tokens_without_package_installed(results):
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    assert results["counts"] == {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in ROWS
    }


def test_worker_reuses_encoder_across_tasks(results):
    assert results["uses"] == [1, 2, 3]
