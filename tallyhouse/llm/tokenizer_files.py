"""Locate tokenizer definition files and broadcast them to executors."""

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer[T](
    spark: SparkSession, path: str, build: Callable[[str], T]
) -> Callable[[], T]:
    """Broadcast a tokenizer file and return a task-side loader that applies ``build`` to its text.

    Only the driver needs the file, which is about the size of the vocabulary. Each worker builds
    the object once, so its caches persist across tasks.
    """
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    return lambda: _build_cached(build, definition.value)


@lru_cache(maxsize=1)
def _build_cached[T](build: Callable[[str], T], definition: str) -> T:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return build(definition)
