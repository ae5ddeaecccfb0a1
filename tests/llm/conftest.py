import pytest
import tiktoken
from hypothesis import settings

from rollbook.llm.byte_bpe import BytePairCodec
from rollbook.llm.vocabularies import read_ranked_tokens

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

settings.register_profile("repeatable", deadline=None, derandomize=True)
settings.load_profile("repeatable")


def library_encoding(tokens: list[bytes]) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec.from_rank_file()


@pytest.fixture(scope="session")
def library() -> tiktoken.Encoding:
    """Reference tiktoken encoding with the same vocabulary as ``codec``."""
    return library_encoding(read_ranked_tokens())
