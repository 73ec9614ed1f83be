"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

Text is segmented into the pieces with the highest total log score. A double-array trie finds the matching pieces at
each position, and the Viterbi algorithm selects the best path through them. Out-of-vocabulary characters use byte
fallback. No normalisation is applied, so decoding reproduces the original text exactly.
"""

import os
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, arrow_udf, col, zeroifnull
from sentencepiece import SentencePieceProcessor

from tillwatch.llm.batches import sizes_to_offsets, iter_slices, iter_text_slices
from tillwatch.llm.decisions import unique_column_name
from tillwatch.llm.double_array import DoubleArray
from tillwatch.session import limit_arrow_batch_size

DEFAULT_MODEL = "piece_bpe_32k.model"

# The character that represents a space in a model's pieces.
WHITESPACE_MARKER = "▁"

# Out-of-vocabulary characters score this much below the lowest-scoring piece, matching SentencePiece.
UNKNOWN_PENALTY = 10.0

# Scores are quantised to multiples of this, so that sums are exact and ties don't depend on summation order.
_SCORE_UNIT = 2.0**-20

_MAX_CHAR_BYTES = 4

_TEXT_BATCH_BYTES = 1024 * 1024
_LATTICE_BATCH_BYTES = 64 * 1024
_DECODE_BATCH_SIZE = 1_000


@dataclass(frozen=True)
class Vocabulary:
    """The surface bytes and log score of each token id.

    `fallback` maps each byte of an unknown character to a token id, or to -1 to emit nothing. `joinable` marks the
    byte pairs that can be adjacent within a piece or character. If `adds_space` is set, a space is prepended to
    the text before encoding.
    """

    surfaces: pa.Array
    scores: np.ndarray
    trie: DoubleArray
    fallback: np.ndarray
    unknown_score: float
    joinable: np.ndarray
    adds_space: bool


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece model, by default `DEFAULT_MODEL` from the `TOKENIZER_DIR` directory.

    Unigram models provide log probabilities. BPE models store integer merge ranks instead, so their log
    probabilities are estimated from piece order using Zipf's law. The resulting ids differ from true BPE output,
    but decode to the same text. If the model has no byte pieces, unknown characters map to the unknown id.
    """
    model = SentencePieceProcessor(
        model_file=model_file
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    surfaces, piece_to_id = [], {}
    fallback = np.where(
        _is_continuation_byte(np.arange(256)), -1, model.unk_id()
    ).astype(np.int32)
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            surfaces.append(bytes([int(piece[1:-1], 16)]))
            fallback[ord(surfaces[-1])] = piece_id
        elif model.is_unknown(piece_id):
            surfaces.append("�".encode())
        elif model.is_control(piece_id) or model.is_unused(piece_id):
            surfaces.append(b"")
        else:
            surfaces.append(piece.replace(WHITESPACE_MARKER, " ").encode())
            piece_to_id[surfaces[-1]] = piece_id

    ids = list(piece_to_id.values())
    scores = np.array([model.get_score(piece_id) for piece_id in range(len(model))])
    if np.array_equal(scores, scores.round()):
        frequencies = 1 / np.arange(1, len(ids) + 1)
        scores[ids] = np.log(frequencies / frequencies.sum())
    scores = (scores / _SCORE_UNIT).round() * _SCORE_UNIT

    joinable = np.tile(_is_continuation_byte(np.arange(256)), 256)
    joinable[
        [
            256 * first + second
            for piece in piece_to_id
            for first, second in pairwise(piece)
        ]
    ] = True
    return Vocabulary(
        surfaces=pa.array(surfaces, pa.binary()),
        scores=scores,
        trie=DoubleArray.of(piece_to_id),
        fallback=fallback,
        unknown_score=scores[ids].min() - UNKNOWN_PENALTY,
        joinable=joinable,
        adds_space=model.normalize("a") != "a",
    )


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _flatten_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array, which must not contain nulls."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _build_lattice(
    vocabulary: Vocabulary, data: np.ndarray, limits: np.ndarray
) -> list[np.ndarray]:
    """Return the start, end, id and score of each lattice edge: one per matched piece or unknown-character byte.

    Edges start in the first `len(limits)` positions, and `limits[i]` is the furthest end for an edge starting at i.
    """
    is_lead_byte = ~_is_continuation_byte(data[: len(limits) + _MAX_CHAR_BYTES])
    char_index = is_lead_byte.cumsum()
    edges = []
    is_known = np.zeros(len(char_index) + 1, bool)
    for length, starts, ids in vocabulary.trie.matches(data, limits):
        edges.append((starts, starts + length, ids, vocabulary.scores[ids]))
        if length <= _MAX_CHAR_BYTES:
            start_chars = char_index[starts]
            is_known[start_chars[start_chars == char_index[starts + length - 1]]] = True
    unknown_positions = np.flatnonzero(~is_known[char_index[: len(limits)]]).astype(
        np.int32
    )
    penalties = is_lead_byte[unknown_positions] * vocabulary.unknown_score
    edges.append(
        (
            unknown_positions,
            unknown_positions + 1,
            vocabulary.fallback[data[unknown_positions]],
            penalties,
        )
    )
    return list(map(np.concatenate, zip(*edges)))


def _compute_backpointers(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each position, the id and start of the last piece on the best path from the start of its word.

    No piece ends at position 0, so it serves as the start sentinel for every word. The lattice is built one window
    at a time, and all words in a window advance in lockstep, byte by byte. Ties go to the longer piece.
    """
    best_scores = np.full(len(data) + 1, -np.inf)
    best_scores[0] = 0
    last_ids, backpointers = np.zeros((2, len(best_scores)), np.int32)
    for window in iter_slices(len(data), _LATTICE_BATCH_BYTES):
        window_start = window.start
        word_idx = offsets.searchsorted(np.arange(*window.indices(len(data))), "right")
        starts, ends, ids, scores = _build_lattice(
            vocabulary, data[window_start:], offsets[word_idx] - window_start
        )
        word_starts = (offsets[word_idx - 1] - window_start)[starts]
        steps = ends - np.maximum(word_starts, 0)
        order = steps.astype(np.min_scalar_type(steps.max(initial=0))).argsort(
            kind="stable"
        )
        origins = np.where(starts == word_starts, 0, window_start + starts)[order]
        ends = window_start + ends[order]
        ids = ids[order]
        scores = scores[order]

        previous_scores = best_scores[ends]
        for low, high in pairwise(sizes_to_offsets(np.bincount(steps)).tolist()):
            np.maximum.at(
                best_scores,
                ends[low:high],
                best_scores[origins[low:high]] + scores[low:high],
            )
        path_scores = best_scores[origins] + scores
        best_edges = np.flatnonzero(
            (path_scores == best_scores[ends]) & (path_scores > previous_scores)
        )
        # Edges with the same end are sorted by length and the last assignment wins, so ties keep the longest.
        last_ids[ends[best_edges]], backpointers[ends[best_edges]] = (
            ids[best_edges],
            origins[best_edges],
        )
    return last_ids, backpointers


def _viterbi(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    """Return the token ids of the highest-scoring segmentation of each word."""
    data, offsets = _flatten_binary_array(words)
    last_ids, backpointers = _compute_backpointers(vocabulary, data, offsets)
    on_path = np.zeros(len(backpointers), bool)
    positions = offsets[1:]
    while len(positions := positions[positions > 0]):
        on_path[positions] = True
        positions = backpointers[positions]
    path = np.flatnonzero(on_path & (last_ids >= 0))
    return pa.ListArray.from_arrays(path.searchsorted(offsets, "right"), last_ids[path])


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Encode each text as a list of token ids.

    A byte pair that no piece spans is a token boundary in every segmentation. Texts are split into words at these
    boundaries, and each distinct word is encoded only once.
    """
    raw = texts.cast(pa.binary()).fill_null(b"")
    if vocabulary.adds_space:
        raw = pc.if_else(
            pc.equal(raw, b""), raw, pc.binary_replace_slice(raw, 0, 0, b" ")
        )
    data, offsets = _flatten_binary_array(raw)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = _to_binary_array(data, boundaries).dictionary_encode()
    encoded = _viterbi(vocabulary, words.dictionary).take(words.indices)
    first_word_idx = boundaries.searchsorted(offsets)
    return pa.ListArray.from_arrays(
        encoded.offsets.take(first_word_idx), encoded.values, mask=texts.is_null()
    )


def decode_ids(vocabulary: Vocabulary, token_ids: pa.Array) -> pa.Array:
    """Decode each list of token ids to text, skipping control, null and out-of-range ids."""
    flat_ids = token_ids.flatten()
    in_range = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocabulary.surfaces))
    )
    data, offsets = _flatten_binary_array(
        vocabulary.surfaces.take(pc.if_else(in_range, flat_ids, None)).fill_null(b"")
    )
    joined = _to_binary_array(
        data,
        offsets[
            sizes_to_offsets(pc.list_value_length(token_ids).fill_null(0).to_numpy())
        ],
    )
    prefix = b" " if vocabulary.adds_space else b""
    texts = [
        raw.removeprefix(prefix).decode(errors="replace") for raw in joined.to_pylist()
    ]
    return pa.array(
        texts, pa.string(), mask=token_ids.is_null().to_numpy(zero_copy_only=False)
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise `text`, adding `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the same text).

    - Null text gives null ids and empty text gives an empty list; both have 0 tokens. Long texts are never truncated.
    - A literal whitespace marker in the text uses byte fallback, so that it isn't decoded as a space.
    - Rows are encoded independently, so document ids and duplicates don't matter. Empty input gives empty output.
    - Other columns pass through unless an output column overwrites them.
    """

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        token_ids = encode_texts(vocabulary, texts)
        round_trip = pc.equal(decode_ids(vocabulary, token_ids), texts).fill_null(True)
        return pa.StructArray.from_arrays(
            [token_ids, round_trip], ["token_ids", "round_trip"]
        )

    @arrow_udf("token_ids array<int>, round_trip boolean")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                encode_and_verify(chunk)
                for chunk in iter_text_slices(texts, _TEXT_BATCH_BYTES)
            ]
        )

    limit_arrow_batch_size(docs.sparkSession)
    temp_col = unique_column_name(docs, "pieces")
    encoded = col(temp_col)
    n_tokens = zeroifnull(array_size(encoded.token_ids)).cast("long")
    output_columns = {
        "token_ids": encoded.token_ids,
        "n_tokens": n_tokens,
        "round_trip": encoded.round_trip,
    }
    return (
        docs.withColumn(temp_col, encode_udf("text"))
        .withColumns(output_columns)
        .drop(temp_col)
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into `text`. Nulls are preserved, and invalid UTF-8 is replaced with U+FFFD."""

    @arrow_udf("string")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        chunks = iter_slices(len(token_ids), _DECODE_BATCH_SIZE)
        return pa.concat_arrays(
            [decode_ids(vocabulary, token_ids[chunk]) for chunk in chunks]
        )

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("text", decode_udf("token_ids"))
