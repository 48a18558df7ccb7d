"""Production settings shared by the predefined queries and the corpus pipeline."""

import logging
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fraudloom.llm.mixing import TemperatureTarget, sample_mixture
from fraudloom.llm.piece_model import PieceModel
from fraudloom.llm.tables import sanitized_text
from fraudloom.llm.topics import classify_topic
from fraudloom.llm.url_filter import ALLOW, BLOCK

log = logging.getLogger(__name__)

PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

MIX_TARGETS = {
    "topic": TemperatureTarget(0.9),
    "lang": TemperatureTarget(0.7),
    "source": TemperatureTarget(0.5),
}
MIX_TOKEN_SHARE = 0.5

URL_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.fraudloom.surrogate.secret"
_DEMO_KEY = "public trial key"


def mix_sources(documents: DataFrame) -> DataFrame:
    """Rebalance sources, languages and topics with temperature sampling. Topics are inferred from the text."""
    return sample_mixture(
        documents,
        MIX_TARGETS,
        MIX_TOKEN_SHARE,
        labels={"topic": classify_topic(sanitized_text())},
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's secret key for PII surrogates, falling back to a public key suitable only for demos."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set; surrogates are made with a public key",
            SURROGATE_KEY_SETTING,
        )
    return (key or _DEMO_KEY).encode()


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model used for training."""
    return PieceModel(get_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return Path(tokenizer_dir, filename)
