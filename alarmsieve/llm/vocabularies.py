"""Read a tokenizer file once on the driver and broadcast it, so executors need no local copy."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

_MAX_BYTES = 128 << 20


def vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, filename)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Validate the size of a tokenizer file and broadcast its bytes."""
    if os.path.getsize(path) > _MAX_BYTES:
        raise ValueError(
            f"{path} is too large for a vocabulary: more than {_MAX_BYTES:,} bytes"
        )
    return spark.sparkContext.broadcast(Path(path).read_bytes())
