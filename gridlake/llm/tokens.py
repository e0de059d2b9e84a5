"""Token ids of whole texts, from any ``tokenizers`` file that never joins words across white space.

Corpora repeat their words, so each worker keeps the ids of the pieces between
white space that it has met and tokenises only new ones. The result equals
encoding each whole text.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gridlake.llm.common import binary_column, ragged, share_package, store, text_slices

END_ID = 1
MOST_KEPT = 600_000
# Byte tables: ASCII white space to blanks, and also A-Z to lower case.
SPACED = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERED = bytes(SPACED[b] + 32 * (65 <= b <= 90) for b in range(256))
# Letters below this one never depend on their neighbours; this one becomes two characters in lower case.
FIRST_OTHER = "\u0130"
STOPS = ".,;:!?|"
_IS_LETTER, _IS_STOP = np.zeros(256, bool), np.zeros(256, bool)
_IS_LETTER[97:123] = True
_IS_STOP[list(STOPS.encode())] = True


def part_stops(data: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Put a blank between a letter from a to z and the punctuation after it, so that "word" and "word," share a piece.

    Returns the new bytes and where each text begins and the last ends.
    """
    values = np.frombuffer(data, np.uint8)
    at = np.flatnonzero(_IS_LETTER[values[:-1]] & _IS_STOP[values[1:]]) + 1
    return np.insert(values, at, 32).tobytes(), (offsets + np.searchsorted(at, offsets)).astype(np.int32)


class _Letters(dict):
    """What the tokenizer makes of each letter, by code point; letters are looked up as they occur."""

    def __init__(self, unit_of):
        super().__init__()
        self.unit_of = unit_of

    def __missing__(self, code: int) -> str:
        self[code] = unit = self.unit_of(chr(code))
        return unit


class PieceTokenizer:
    """Encodes Arrow string arrays to ids, remembering pieces it has seen (``MOST_KEPT`` at most)."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Letters make up one unit, each in its own way, and punctuation another.
        self.letters = _Letters(lambda letter: "".join(self._units([letter])[0]))
        self.plain_words = self._units(["Ab", "aB.,", "Éaéß"]) == [["ab"], ["ab", ".,"], ["Éaéß".translate(self.letters)]]
        self.narrow = self.tokenizer.get_vocab_size() <= 1 << 16
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {"": 0}
        self.unit_ids: dict[str, array] = {}
        self.ids, self.lengths = array("I"), array("i", [0])

    def _units(self, pieces: list[str]) -> list[list[str]]:
        """Each piece as the tokenizer's own units, in its normalised form."""
        normalise = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
        joined = normalise(" ".join(pieces))
        parts = joined.split(" ")
        if len(parts) != len(pieces) or len(joined.split()) != len(pieces):
            return [[u for u, _ in cut(normalise(p))] for p in pieces]
        ends = np.cumsum([len(p) + 1 for p in parts])
        out: list[list[str]] = [[] for _ in pieces]
        units = cut(joined)
        for (unit, _), i in zip(units, np.searchsorted(ends, [at[0] for _, at in units], side="right").tolist()):
            out[i].append(unit)
        return out

    def _ids_of_unit(self, unit: str) -> list[int]:
        ids = self.unit_ids.get(unit)
        if ids is None:
            ids = self.unit_ids[unit] = array("I", [t.id for t in self.tokenizer.model.tokenize(unit)])
        return ids

    def _learn(self, pieces: list[str]) -> None:
        rest = []
        tokenize = self.tokenizer.model.tokenize
        for piece in pieces:
            if self.plain_words and piece.isalpha() and (piece.isascii() or max(piece) < FIRST_OTHER):
                self._add(piece, [t.id for t in tokenize(piece.translate(self.letters))])
                continue
            word = piece.rstrip(STOPS) if self.plain_words else ""
            if word.isalpha() and max(word) < FIRST_OTHER:
                self._keep(piece, [word.translate(self.letters), piece[len(word):]])
            else:
                rest.append(piece)
        special = [p for p in rest if any(s in p for s in self.special)]
        rest = [p for p in rest if p not in set(special)] if special else rest
        for first in range(0, len(rest), 1000):
            some = rest[first:first + 1000]
            for piece, units in zip(some, self._units(some)):
                self._keep(piece, units)
        for piece in special:
            self._add(piece, self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def _keep(self, piece: str, units: list[str]) -> None:
        ids = self._ids_of_unit(units[0]) if units else ()
        for unit in units[1:]:
            ids = ids + self._ids_of_unit(unit)
        self._add(piece, ids)

    def _add(self, piece: str, ids) -> None:
        self.known[piece] = len(self.lengths)
        self.lengths.append(len(ids))
        self.ids.extend(ids)

    def _has_special(self, texts: pa.Array) -> bool:
        return any(pc.any(pc.match_substring(texts, s)).as_py() for s in self.special)

    @staticmethod
    def _pieces(texts: pa.Array, table: bytes) -> tuple[pa.Array, pa.Array, list[str]]:
        """The pieces between white space per text, all of them as a dictionary, and the distinct ones."""
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = memoryview(texts.buffers()[2] or b"")[offsets[0]:offsets[-1]].tobytes().translate(table)
        offsets = offsets - offsets[0]
        if table is LOWERED:
            data, offsets = part_stops(data, offsets)
        plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data))
        pieces = pc.split_pattern(plain, " ")
        words = pc.list_flatten(pieces).dictionary_encode()
        return pieces, words, words.dictionary.to_pylist()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and the number of ids of each text."""
        texts = texts.fill_null("")
        # Upper case and punctuation tell a special token from ordinary text.
        plain = self.plain_words and not self._has_special(texts)
        pieces, words, distinct = self._pieces(texts, LOWERED if plain else SPACED)
        if len(self.known) > MOST_KEPT:
            self.forget()
        self._learn([p for p in distinct if p not in self.known])
        where = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        where = where[words.indices.to_numpy()] if len(where) else np.zeros(0, np.int64)
        all_lengths = np.array(self.lengths, np.int64)
        starts, lengths = (np.cumsum(all_lengths) - all_lengths)[where], all_lengths[where]
        ids = np.array(self.ids, np.uint32)[ragged(starts, lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy())])
        return ids, np.diff(ends[bounds])


@lru_cache(maxsize=2)
def tokenizer_of(path: str) -> PieceTokenizer:
    return PieceTokenizer(path)


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts, each followed by ``end_id``."""
    return np.insert(ids, np.cumsum(lengths), end_id).astype(np.uint32), lengths + 1


def ids_of(cell: pa.Scalar, n_tokens: int) -> np.ndarray:
    """The ids in a cell of a token table."""
    data = cell.as_buffer()
    return np.frombuffer(data, f"<u{data.size // max(1, n_tokens)}")


def token_table(docs: DataFrame, tokenizer_path: str, keep: list[str], end_id: int = END_ID,
                label: str = "tokens") -> DataFrame:
    """Store the ids of every text (null: none) and return the stored table.

    Columns: ``keep`` unchanged, ``row`` long (unique), ``n_tokens`` long with the end
    id, ``ids`` binary (little-endian, 16 or 32 bits an id; see ``ids_of``). Each text is tokenised once;
    later steps read only the columns they need.
    """
    share_package(docs.sparkSession)
    kept = docs.select(*keep, "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")

    def encode(batches):
        tokenizer = tokenizer_of(tokenizer_path)
        row = TaskContext.get().partitionId() << 33
        for table in text_slices(batches, "text"):
            ids, lengths = with_end(*tokenizer.encode(table["text"].combine_chunks()), end_id)
            if tokenizer.narrow:
                ids = ids.astype("<u2")
            cells = binary_column(ids, np.concatenate([[0], np.cumsum(lengths)]))
            out = table.drop(["text"]).append_column("row", pa.array(np.arange(row, row + len(lengths))))
            out = out.append_column("n_tokens", pa.array(lengths.astype(np.int64))).append_column("ids", cells)
            row += len(lengths)
            yield from out.to_batches()

    return store(kept.mapInArrow(encode, f"{schema}, row long, n_tokens long, ids binary"), label)
