"""Load public tokenizer vocabularies from a given folder, defaulting to ``TOKENIZER_DIR``."""

import json
import os
import re
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"


class Pieces(NamedTuple):
    """A SentencePiece vocabulary, with whitespace markers replaced by literal spaces."""

    size: int
    ids: dict[str, int]
    scores: list[float]
    byte_ids: list[int]
    unknown_id: int
    unknown_text: str


def read_pieces(
    folder: str | None = None, filename: str = "piece_bpe_32k.model"
) -> Pieces:
    """Read a BPE model's vocabulary. It must have byte fallback and normalise only spaces."""
    model = SentencePieceProcessor(model_file=_resolve_path(folder, filename))
    size = model.get_piece_size()
    special_token_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
        for piece_id in range(size)
        if not any(check(piece_id) for check in special_token_checks)
    }
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    sample_text = " Aﬁ  \t"
    is_supported = (
        all(map(model.is_byte, byte_ids))
        and model.normalize(sample_text) == f" {sample_text}".replace(" ", SPACE_MARK)
        and all(
            " " not in piece.lstrip(" ") and set(piece) <= ids.keys() for piece in ids
        )
    )
    if not is_supported:
        raise ValueError(
            f"{filename} must have byte fallback, not normalise, and split at spaces"
        )
    scores = [model.get_score(piece_id) for piece_id in range(size)]
    return Pieces(
        size, ids, scores, byte_ids, model.unk_id(), model.decode([model.unk_id()])
    )


def read_whole_words(
    folder: str | None = None, filename: str = "word_bpe_49k.json"
) -> list[str]:
    """Read words of three or more letters a-z from a vocabulary with end-of-word markers."""
    with open(_resolve_path(folder, filename), encoding="utf-8") as file:
        vocab = json.load(file)["model"]["vocab"]
    return [
        match[1] for token in vocab if (match := re.fullmatch("([a-z]{3,})</w>", token))
    ]


def _resolve_path(folder: str | None, filename: str) -> str:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder or not os.path.isfile(path := os.path.join(folder, filename)):
        raise FileNotFoundError(f"No {filename}: name its folder, or set TOKENIZER_DIR")
    return path
