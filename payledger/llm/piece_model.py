"""A SentencePiece BPE model: normaliser, piece encoder and decoder.

Built for batches: the distinct words of many texts are merged side by side in
arrays, and a bounded cache keeps frequent words between batches.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable
from itertools import chain

import numpy as np
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
_NONE = np.int32(2**31 - 1)
_CACHED_WORDS = 250_000
# Words up to this length are merged side by side, longer ones on their own.
_BATCH_CHARS = 48
_TABLE_BITS = 20


class CharacterMap:
    """Longest-prefix replacement through a compiled character map.

    The map is a double-array trie over UTF-8 bytes whose leaves point to
    zero-terminated replacements.
    """

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], np.uint32).tolist()
        self.strings = compiled[4 + size :]

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``data[start:]``."""
        units, found = self.units, None
        unit = units[0]
        node = (unit >> 10) << ((unit & 512) >> 6)
        for at in range(start, len(data)):
            node ^= data[at]
            unit = units[node]
            if unit & 0x800000FF != data[at]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit >> 8 & 1:
                found = at + 1 - start, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        length, at = found
        return length, self.strings[at : self.strings.index(0, at)]

    def apply(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The mapped text, and for each of its bytes where its source ends."""
        out, ends, at = bytearray(), [], 0
        while at < len(data):
            if match := self.longest(data, at):
                length, new = match
            else:
                length = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                new = data[at : at + length]
            at += length
            out += new
            # Unchanged characters keep their bytes' own places.
            same = len(new) == length
            ends.extend(range(at - length + 1, at + 1) if same else [at] * len(new))
        return bytes(out), np.array(ends, dtype=np.int64)


class PairTable:
    """Merge ranks of pairs of pieces, by open hashing over several levels."""

    def __init__(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        self.levels = []
        factor = 0x9E3779B97F4A7C15
        while len(keys):
            slots = self._slots(keys, np.uint64(factor))
            _, first = np.unique(slots, return_index=True)
            table = np.full(1 << _TABLE_BITS, -1, dtype=np.int64)
            values = np.full(1 << _TABLE_BITS, _NONE, dtype=np.int32)
            table[slots[first]], values[slots[first]] = keys[first], ranks[first]
            self.levels.append((np.uint64(factor), table, values))
            left = np.ones(len(keys), dtype=bool)
            left[first] = False
            keys, ranks = keys[left], ranks[left]
            factor = factor * 0xD1342543DE82EF95 % (1 << 64) | 1

    @staticmethod
    def _slots(keys: np.ndarray, factor: np.uint64) -> np.ndarray:
        return ((keys.astype(np.uint64) * factor) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``_NONE`` where it makes no piece."""
        keys = left.astype(np.int64) << 32 | right
        out = np.full(len(keys), _NONE, dtype=np.int32)
        for factor, table, values in self.levels:
            slots = self._slots(keys, factor)
            hit = table[slots] == keys
            out[hit] = values[slots[hit]]
        return out


class PieceSurfaces:
    """The bytes that each piece stands for; all that decoding needs."""

    def __init__(self, serialized: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(serialized)
        self.normalizer = proto.normalizer_spec
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.surfaces: list[bytes] = []
        for piece in proto.pieces:
            surface = piece.piece.replace(SPACE, " ").encode()
            if piece.type == kinds.BYTE:
                surface = bytes([int(piece.piece[3:5], 16)])
            elif piece.type == kinds.CONTROL:
                surface = b""
            elif piece.type == kinds.UNKNOWN:
                surface = proto.trainer_spec.unk_surface.encode()
            self.surfaces.append(surface)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids. Bytes that are no UTF-8 become U+FFFD."""
        surfaces = self.surfaces
        data = b"".join([surfaces[i] for i in ids])
        spec = self.normalizer
        if spec.remove_extra_whitespaces:
            data = data.lstrip(b" ")
        elif spec.add_dummy_prefix and data[:1] == b" ":
            data = data[1:]
        return data.decode("utf-8", "replace")


class PieceModel(PieceSurfaces):
    """Encoding and decoding as the model file defines them."""

    def __init__(self, serialized: bytes) -> None:
        super().__init__(serialized)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(serialized)
        trainer = proto.trainer_spec
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback:
            raise ValueError("Only BPE models with byte fallback are supported")
        if trainer.treat_whitespace_as_suffix or any(p.type == kinds.USER_DEFINED for p in proto.pieces):
            raise ValueError("Suffix white space and user-defined pieces are not supported")
        compiled = self.normalizer.precompiled_charsmap
        self.character_map = CharacterMap(compiled) if compiled else None
        self.begin, self.end = trainer.bos_id, trainer.eos_id
        self.byte_ids = np.zeros(256, dtype=np.int64)
        self.ids: dict[str, int] = {}
        scores = []
        for i, piece in enumerate(proto.pieces):
            if piece.type == kinds.BYTE:
                self.byte_ids[self.surfaces[i][0]] = i
            elif piece.type not in (kinds.CONTROL, kinds.UNKNOWN):
                self.ids[piece.piece.replace(SPACE, " ")] = i
            scores.append(piece.score)
        self.sizes = np.array([len(s) for s in self.surfaces])
        self._rank_pairs(np.array(scores))
        # Words can be encoded apart when no piece has a space after another character.
        self.splits = not any(" " in p.lstrip(" ") for p in self.ids)
        self.cache: dict[str, bytes] = {}

    def _rank_pairs(self, scores: np.ndarray) -> None:
        order = np.argsort(-scores, kind="stable")
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        self.of_rank = order.astype(np.int64)
        pairs = [
            (self._symbol(piece[:i]), self._symbol(piece[i:]), rank[own])
            for piece, own in self.ids.items()
            for i in range(1, len(piece))
            if (i == 1 or piece[:i] in self.ids) and (i == len(piece) - 1 or piece[i:] in self.ids)
        ]
        left, right, ranks = np.array(pairs, dtype=np.int64).T
        self.pairs = PairTable(left << 32 | right, ranks.astype(np.int32))

    def _symbol(self, part: str) -> int:
        """A piece's id; characters without one come after all pieces."""
        return self.ids[part] if part in self.ids else len(self.surfaces) + ord(part)

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """The text to split into pieces, with plain spaces, and its alignment.

        The alignment gives, for each byte of the result, where its source ends.
        It is None when only the leading space was added.
        """
        spec = self.normalizer
        if not text:
            return "", None
        if not (self.character_map or spec.remove_extra_whitespaces or SPACE in text):
            return (" " if spec.add_dummy_prefix else "") + text, None
        data = text.encode()
        if self.character_map:
            data, ends = self.character_map.apply(data)
        else:
            ends = np.arange(1, len(data) + 1)
        if (mark := SPACE.encode()) in data:
            # The mark for a space means a space in a text as well.
            places = np.array([m.start() for m in re.finditer(mark, data)])
            keep = np.ones(len(data), dtype=bool)
            keep[places], keep[places + 1] = False, False
            codes = np.frombuffer(data, np.uint8).copy()
            codes[places + 2] = 0x20
            data, ends = codes[keep].tobytes(), ends[keep]
        if spec.remove_extra_whitespaces:
            codes = np.frombuffer(data, np.uint8)
            space = codes == 0x20
            keep = ~space | np.concatenate(([False], ~space[:-1]))
            last = np.flatnonzero(~space)
            keep[last[-1] + 1 if len(last) else 0 :] = False
            data, ends = codes[keep].tobytes(), ends[keep]
        if not data:
            return "", None
        if spec.add_dummy_prefix:
            data, ends = b" " + data, np.concatenate(([0], ends))
        return data.decode(), ends

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Piece ids of each text, and the byte of the text where each piece ends."""
        normal = [self.normalise(t) for t in texts]
        parts = [_WORDS.findall(t) if self.splits else [t] * bool(t) for t, _ in normal]
        self._learn(set(chain.from_iterable(parts)))
        known = self.cache
        out = []
        for (_, ends), words in zip(normal, parts, strict=True):
            pieces = np.frombuffer(b"".join([known[w] for w in words]), np.uint32).reshape(-1, 2)
            reached = np.cumsum(pieces[:, 1], dtype=np.int64)
            if ends is None:
                reached -= bool(self.normalizer.add_dummy_prefix)
            else:
                reached = ends[reached - 1]
            out.append((pieces[:, 0], reached))
        return out

    def _learn(self, words: set[str]) -> None:
        if len(self.cache) > _CACHED_WORDS:
            self.cache = {w: self.cache[w] for w in words if w in self.cache}
        new = [w for w in words if w not in self.cache]
        short = [w for w in new if len(w) <= _BATCH_CHARS]
        for i in range(0, len(short), 10_000):
            self._merge(short[i : i + 10_000])
        for word in new:
            if len(word) > _BATCH_CHARS:
                self._merge_long(word)

    def _symbols(self, text: str) -> np.ndarray:
        """Initial symbols, one for each character."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        values, places = np.unique(codes, return_inverse=True)
        return np.array([self._symbol(chr(v)) for v in values.tolist()], dtype=np.int64)[places]

    def _merge(self, words: list[str]) -> None:
        """Merge the best pair of every word at once, until none has any."""
        if not words:
            return
        symbols = self._symbols("".join(words))
        lengths = np.array([len(w) for w in words])
        owner = np.repeat(np.arange(len(words)), lengths)
        ranks = np.full(len(symbols), _NONE, dtype=np.int32)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inner] = self.pairs.ranks(symbols[inner], symbols[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            best = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(owner)))
            open_ = best < _NONE
            if not open_.all() and open_.mean() < 0.7:
                stay = np.repeat(open_, sizes)
                done.append((owner[~stay], symbols[~stay]))
                owner, symbols, ranks = owner[stay], symbols[stay], ranks[stay]
                continue
            at = np.flatnonzero((ranks == np.repeat(best, sizes)) & (ranks < _NONE))
            at = at[np.concatenate(([True], owner[at[1:]] != owner[at[:-1]]))]
            symbols[at] = self.of_rank[ranks[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            owner, symbols, ranks = owner[keep], symbols[keep], ranks[keep]
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(symbols) - 1)
                same = (owner[left] == owner[right]) & (left != right)
                ranks[left] = np.where(same, self.pairs.ranks(symbols[left], symbols[right]), _NONE)
        owner, symbols = (np.concatenate(c) for c in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        self._store(words, owner[order], symbols[order])

    def _store(self, words: list[str], owner: np.ndarray, symbols: np.ndarray) -> None:
        """Cache the words' pieces, with the source bytes that each covers."""
        vocabulary = len(self.surfaces)
        chars = np.maximum(symbols - vocabulary, 0)
        unknown = symbols >= vocabulary
        # A character outside the vocabulary becomes the pieces of its bytes.
        counts = np.where(unknown, 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000), 1)
        total = np.cumsum(counts)
        pieces = np.empty((int(total[-1]), 2), dtype=np.uint32)
        plain = (total - counts)[~unknown]
        pieces[plain, 0] = symbols[~unknown]
        pieces[plain, 1] = self.sizes[symbols[~unknown]]
        if unknown.any():
            data = "".join(map(chr, chars[unknown].tolist())).encode()
            spelled = np.repeat(unknown, counts)
            pieces[spelled, 0] = self.byte_ids[np.frombuffer(data, np.uint8)]
            pieces[spelled, 1] = 1
        borders = np.concatenate(([0], total))[np.searchsorted(owner, np.arange(len(words) + 1))]
        packed, borders = pieces.tobytes(), (borders * 8).tolist()
        self.cache.update(zip(words, map(packed.__getitem__, map(slice, borders, borders[1:])), strict=False))

    def _merge_long(self, word: str) -> None:
        """One word by a heap of its pairs, in time that follows its length."""
        symbols = self._symbols(word)
        ranks = self.pairs.ranks(symbols[:-1], symbols[1:])
        parts: list[int | None] = symbols.tolist()
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        heap = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(ranks.tolist()) if r < _NONE]
        heapq.heapify(heap)
        while heap:
            rank, left, a, b = heapq.heappop(heap)
            right = after[left]
            if parts[left] != a or right >= len(parts) or parts[right] != b:
                continue
            parts[left], parts[right] = int(self.of_rank[rank]), None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            for x, y in ((before[left], left), (left, after[left])):
                if x >= 0 and y < len(parts):
                    new = self._rank_of(parts[x], parts[y])
                    if new < _NONE:
                        heapq.heappush(heap, (new, x, parts[x], parts[y]))
        kept = np.array([p for p in parts if p is not None], dtype=np.int64)
        self._store([word], np.zeros(len(kept), dtype=np.int64), kept)

    def _rank_of(self, left: int, right: int) -> int:
        return int(self.pairs.ranks(np.array([left]), np.array([right]))[0])


# Spaces, and the characters up to the next space.
_WORDS = re.compile(" *[^ ]+| +")
