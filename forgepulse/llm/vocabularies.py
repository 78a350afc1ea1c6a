"""Locations of the standard tokenizers' vocabulary files."""

import os

BYTE_BPE = "byte_bpe_50k.tiktoken"
WORD_BPE = "word_bpe_49k.json"


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of `filename` in `directory`, which defaults to $TOKENIZER_DIR.

    Only the driver reads the file; executors receive the vocabulary from the driver.
    """
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
