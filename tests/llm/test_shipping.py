"""Operator code is serialized with each task, so it must unpickle on workers without the library installed."""

import subprocess
import sys

from pyspark import cloudpickle

from slot_planner.llm import (
    batches,
    bpe,
    language_model,
    minhash,
    near_dedup,
    quality,
    tiles,
    token_counts,
    vectors,
)

USED_IN_TASKS = (
    batches.chunks,
    bpe.BytePairCodec,
    language_model.UnitIndex,
    minhash.ShingleSets,
    near_dedup.SimilarityConfig,
    quality.QualityModel,
    tiles.tile_slices,
    token_counts.WordPieceAutomaton,
    vectors.random_hashes,
)
LOAD_WITHOUT_THE_LIBRARY = "import pickle, sys; sys.modules['slot_planner'] = None; pickle.load(sys.stdin.buffer)"


def test_task_code_unpickles_without_the_library():
    pickled_code = cloudpickle.dumps(USED_IN_TASKS)
    worker = subprocess.run(
        [sys.executable, "-c", LOAD_WITHOUT_THE_LIBRARY],
        input=pickled_code,
        capture_output=True,
    )
    assert worker.returncode == 0, worker.stderr.decode()
