"""Broadcast a public tokenizer's file to the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from lotpulse.llm.encoders import JsonEncoder, SentencePieceEncoder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 * 1024 * 1024

_ENCODERS = {".json": JsonEncoder, ".model": SentencePieceEncoder}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR]) / name)


class Vocabulary:
    """A Hugging Face tokenizers `.json` file or a SentencePiece `.model` file, for use in tasks.

    The file is read on the driver and broadcast, so executors don't need a local copy.
    """

    def __init__(self, spark: SparkSession, path: str):
        file = Path(path)
        if file.suffix not in _ENCODERS or file.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} isn't a .json or .model file of up to {MAX_FILE_BYTES} bytes"
            )
        self._build = _ENCODERS[file.suffix]
        self._shared = spark.sparkContext.broadcast({"content": file.read_bytes()})

    def encoder(self) -> JsonEncoder | SentencePieceEncoder:
        """Return this process's encoder, building it on first use.

        The encoder is stored in the broadcast value, so its cache is reused across tasks.
        """
        state = self._shared.value
        if "encoder" not in state:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = self._build(state["content"])
        return state["encoder"]
