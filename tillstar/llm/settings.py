"""Environment and session configuration for the built-in queries and the corpus pipeline."""

from __future__ import annotations

import argparse
import os
import warnings
from pathlib import Path

from pyspark.sql import SparkSession

from tillstar.llm.piece_model import PieceModel, load_piece_model

MODEL_FILE = "piece_bpe_32k.model"
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.tillstar.pseudonyms.secret"
_TRIAL_KEY = "public key for trial runs"


def get_piece_model(path: str | Path | None = None) -> PieceModel:
    """Load the tokenizer model from ``path``, or the default model from TOKENIZER_DIR."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"name a model, or set TOKENIZER_DIR to the folder of {MODEL_FILE}"
        )
    return load_piece_model(path or Path(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def add_trial_option(parser: argparse.ArgumentParser) -> None:
    """Add the ``--trial`` flag, which allows running without a secret pseudonymization key."""
    parser.add_argument(
        "--trial", action="store_true", help=f"allow a run without {PSEUDONYM_KEY_CONF}"
    )


def require_secret_key(
    spark: SparkSession, parser: argparse.ArgumentParser, is_trial: bool
) -> None:
    """Exit with a usage error if no pseudonymization key is set, unless this is a trial run."""
    if not is_trial and not spark.conf.get(PSEUDONYM_KEY_CONF, None):
        parser.error(
            f"set {PSEUDONYM_KEY_CONF}, or say --trial for pseudonyms that anyone can undo"
        )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's secret key, or warn and fall back to the insecure trial key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONF} is not set, so anyone can undo the pseudonyms",
            stacklevel=2,
        )
    return key or _TRIAL_KEY
