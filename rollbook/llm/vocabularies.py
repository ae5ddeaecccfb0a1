"""Readers for pretrained tokenizer vocabulary files."""

import base64
import os
from pathlib import Path

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranked_tokens(path: str | None = None) -> list[bytes]:
    """Read tokens in rank order from a file with one base64 token and its rank per line.

    Defaults to DEFAULT_RANK_FILE in the directory set by the TOKENIZER_DIR environment variable.
    The file is read on the driver, so executors do not need a copy.
    """
    source = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    lines = (line.split() for line in source.read_bytes().splitlines() if line)
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if set(tokens) != set(range(len(tokens))):
        raise ValueError(f"the ranks in {source} do not count up from 0")
    return [tokens[rank] for rank in range(len(tokens))]
