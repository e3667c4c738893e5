"""Parse a SentencePiece model file and convert it to a Hugging Face ``tokenizers`` tokenizer."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, decoders, models, normalizers

# The metaspace marker, which represents a space inside pieces.
SPACE_MARKER = "▁"

# Values of the enums SentencePiece.Type and TrainerSpec.ModelType in the model's protobuf schema.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, BPE = 1, 2

# Field numbers in that schema, by message.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5

# Protobuf wire types, and the byte sizes of the fixed-width types.
_VARINT, _LENGTH_PREFIXED = 0, 2
_FIXED_SIZES = {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece model fields needed to encode and decode. A piece's id is its list index."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def parse(cls, proto: bytes) -> PieceModel:
        """Parse a ``.model`` file. Raises ValueError if it cannot be converted faithfully."""
        fields = list(_iter_fields(proto))
        entries = [
            dict(_iter_fields(value))
            for field_number, value in fields
            if field_number == _MODEL_PIECES
        ]
        trainer_spec = dict(_iter_fields(dict(fields).get(_MODEL_TRAINER, b"")))
        normalizer_spec = dict(_iter_fields(dict(fields).get(_MODEL_NORMALIZER, b"")))
        model = cls(
            pieces=[entry[_PIECE_TEXT].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(_PIECE_SCORE, bytes(4)))[0]
                for entry in entries
            ],
            kinds=[entry.get(_PIECE_TYPE, NORMAL) for entry in entries],
            algorithm=trainer_spec.get(_MODEL_TYPE, UNIGRAM),
            byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK, False)),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            remove_extra_spaces=bool(normalizer_spec.get(_REMOVE_EXTRA_SPACES, True)),
        )
        if UNKNOWN not in model.kinds or model.algorithm not in (UNIGRAM, BPE):
            raise ValueError("not a unigram or BPE SentencePiece model")
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError(
                "only models that mark spaces at the start of a word are supported"
            )
        if model.algorithm == BPE and {USER_DEFINED, UNUSED} & set(model.kinds):
            raise ValueError(
                "BPE models with user-defined or unused pieces are not supported"
            )
        return model

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with the model's ids. Control tokens in the input are plain text."""
        tokenizer = Tokenizer(self._bpe() if self.algorithm == BPE else self._unigram())
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.remove_extra_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {SPACE_MARKER}]+\z"), "")
            )
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        tokenizer.normalizer = normalizers.Sequence(
            [*steps, normalizers.Replace(" ", SPACE_MARKER)]
        )
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.Replace(SPACE_MARKER, " "),
                decoders.ByteFallback(),
                decoders.Fuse(),
                decoders.Strip(" ", left=int(self.dummy_prefix)),
            ]
        )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""

        def decode_piece(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(piece[1:-1], 16)])
            special_surfaces = {CONTROL: "", UNKNOWN: self.unknown_surface}
            return special_surfaces.get(kind, piece.replace(SPACE_MARKER, " ")).encode()

        return list(map(decode_piece, self.pieces, self.kinds))

    def encodes_words_apart(self) -> bool:
        """Return whether encoding words separately gives the same ids as encoding the full text."""
        return (
            self.dummy_prefix
            and SPACE_MARKER in self.pieces
            and (self.remove_extra_spaces or not self.character_map)
            and not any(
                SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.pieces
            )
        )

    def _names(self) -> list[str]:
        """Return the vocabulary tokens, prefixing a space to those that must never match input.

        Normalized text contains no spaces, so the prefixed tokens cannot match.
        """
        reserved_kinds = (UNKNOWN, CONTROL, UNUSED)
        return [
            f" {piece}" if kind in reserved_kinds else piece
            for piece, kind in zip(self.pieces, self.kinds)
        ]

    def _unigram(self) -> models.Unigram:
        normal_scores = [
            score for score, kind in zip(self.scores, self.kinds) if kind == NORMAL
        ]
        min_score = min(normal_scores, default=0.0)
        max_score = max([*normal_scores, 0.0])

        def adjust_score(piece: str, score: float, kind: int) -> float:
            if kind == USER_DEFINED:
                return len(piece) * max_score - 0.1
            # Penalize byte pieces so that literal text such as "<0x41>" is not encoded as a byte.
            return len(piece) * min_score - 1 if kind == BYTE else score

        scores = map(adjust_score, self.pieces, self.scores, self.kinds)
        vocabulary = list(zip(self._names(), scores))
        return models.Unigram(vocabulary, self.kinds.index(UNKNOWN), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model, inferring the merges because the model file does not store them.

        Two pieces merge if their concatenation is also a piece, ranked by that piece's score.
        """
        entries = zip(self.pieces, self.scores, self.kinds)
        scores = {piece: score for piece, score, kind in entries if kind == NORMAL}
        merges = [
            (piece[:split_index], piece[split_index:])
            for piece in scores
            for split_index in range(1, len(piece))
            if piece[:split_index] in scores and piece[split_index:] in scores
        ]
        # Break score ties with the leftmost merge, so a run of spaces is merged from its start.
        merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
        tokens = self._names()
        return models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            merges,
            unk_token=tokens[self.kinds.index(UNKNOWN)],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
            yield field_number, value
            continue
        size = _FIXED_SIZES.get(wire_type)
        if wire_type == _LENGTH_PREFIXED:
            size, offset = _read_varint(message, offset)
        if size is None or offset + size > len(message):
            raise ValueError("the model file is cut off or is no protobuf message")
        yield field_number, message[offset : offset + size]
        offset += size


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, start + index + 1
    raise ValueError("the model file is cut off or is no protobuf message")
