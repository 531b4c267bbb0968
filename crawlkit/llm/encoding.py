"""Token ids of many texts at once, from a public tokenizer file.

A tokenizer never joins characters across the space before a word or across the end of a word
with a punctuation mark, so a batch of texts is cut there, each different piece is encoded
once, and the ids are put together again.
"""

from __future__ import annotations

import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
#: First bytes of UTF-8 characters among which there is white space beyond ASCII.
_MAYBE_WHITE = np.zeros(256, bool)
_MAYBE_WHITE[[0xC2, 0xE1, 0xE2, 0xE3]] = True
_LETTER = np.array([chr(i).isalpha() and i < 128 for i in range(256)])
#: Second bytes of the letters from U+00C0 to U+00FF, which all begin with 0xC3.
_LATIN = np.array([i in range(0x80, 0xC0) and chr(i + 0x40).isalpha() for i in range(256)])
#: ASCII punctuation other than the apostrophe, which may begin a contraction.
_MARK = np.array([chr(i) in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~" for i in range(256)])
#: A space or line feed and a word of letters that normal forms leave whole.
_WORD = r"^[ \n][A-Za-zÀ-ÖØ-öø-ÿ]+$"


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets of each; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(texts: pa.Array, most: int = 4_000_000) -> list[pa.Array]:
    """``texts`` in runs of about ``most`` bytes; a longer text is a run of its own."""
    ends = np.cumsum(np.diff(utf8(texts)[1]))
    cuts = [0, *(np.flatnonzero(np.diff(ends // most)) + 1), len(texts)]
    return [texts.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]


def pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets that cut ``data`` at the texts' ends, before single spaces or line feeds between words and after words before a mark."""
    space = np.flatnonzero((data[1:-1] == 32) | (data[1:-1] == 10)) + 1
    before, after = data[space - 1], data[space + 1]
    alone = ~(_WHITE[before] | _WHITE[after] | _MAYBE_WHITE[after])
    alone &= ~((before >= 0x80) & (_MAYBE_WHITE[data[space - 2]] | _MAYBE_WHITE[data[space - 3]]))
    cuts = np.zeros(len(data) + 1, bool)
    cuts[space[alone]] = True
    mark = np.flatnonzero(_MARK[data[2:]]) + 2
    cuts[mark[_LETTER[data[mark - 1]] | (data[mark - 2] == 0xC3) & _LATIN[data[mark - 1]]]] = True
    cuts[offsets] = True
    return np.flatnonzero(cuts)


class Encoder:
    """Encodes batches of texts; ``definition`` is the content of a tokenizer's JSON file."""

    def __init__(self, definition: str, end_id: int, keep: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        specials = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.divider, self.divider_id = max(specials.items(), key=lambda t: t[1])
        self.special = re.compile("|".join(map(re.escape, specials)))
        # How much of a piece a token covers: its bytes, or with end-of-word tokens, words that it ends.
        self.suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.covers = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.covers[i] = token.endswith(self.suffix) if self.suffix else len(token)
        self.end_id, self.keep = end_id, keep
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _plain(self, piece: str) -> int:
        """What the tokens of a space or line feed, a word and its punctuation cover in all; 0 for other pieces.

        A letter that its normal form splits makes more words than it seems to, so such pieces aren't plain.
        """
        word = piece[1:].rstrip(".,;:!?")
        if piece[0] not in " \n" or not (word if word.isascii() else unicodedata.normalize("NFC", word)).lower().isalpha():
            return 0
        return 1 + (len(word) + 1 < len(piece)) if self.suffix else len(piece.encode())

    def _covered(self, new: list[str]) -> np.ndarray:
        """``_plain`` of every piece; words of common letters, which most are, are found at once."""
        texts = pa.array(new)
        simple = pc.match_substring_regex(texts, _WORD).to_numpy(zero_copy_only=False)
        covered = np.ones(len(new), np.int64) if self.suffix else pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        for i in np.flatnonzero(~simple).tolist():
            covered[i] = self._plain(new[i])
        return covered

    def _learn(self, new: list[str], group: int = 500) -> None:
        """Encodes unknown pieces, many in one call; plain words are told apart by what their tokens cover."""
        covered = self._covered(new)
        plain = [w for w, c in zip(new, covered) if c]
        if plain:
            self.tokenizer.encode_special_tokens = True
            ids = self._encoded(["".join(plain[i:i + group]) for i in range(0, len(plain), group)])
            ends = np.searchsorted(np.cumsum(self.covers[ids]), np.cumsum(covered[covered > 0])) + 1
            self._keep(plain, ids, np.diff(ends, prepend=0))
        if rest := [w for w, c in zip(new, covered) if not c]:
            self._learn_apart(rest)

    def _learn_apart(self, new: list[str], group: int = 20) -> None:
        """Encodes pieces of any kind: a special token between them keeps them apart."""
        if self.special.search("\n".join(new)):  # some piece spells a special token, which is ordinary text here
            self.tokenizer.encode_special_tokens = True
            found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self._keep(new, np.array([i for f in found for i in f], np.uint32), np.array([len(f) for f in found]))
            return
        self.tokenizer.encode_special_tokens = False
        ids = self._encoded([self.divider.join(new[i:i + group]) + self.divider for i in range(0, len(new), group)])
        ends = np.flatnonzero(ids == self.divider_id)
        self._keep(new, ids[ids != self.divider_id], np.diff(ends, prepend=-1) - 1)

    def _encoded(self, texts: list[str]) -> np.ndarray:
        return np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _keep(self, new: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(new, range(len(self.sizes), len(self.sizes) + len(new))))
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the end id, and the offsets of each text's ids."""
        data, offsets = utf8(texts)
        cuts = pieces(data, offsets) if len(data) else np.zeros(1, np.int64)
        parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)).dictionary_encode()
        if len(self.known) > self.keep:
            self._clear()
        words = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [w for w in words if w not in self.known]:
            self._learn(new)
        starts = np.cumsum(self.sizes) - self.sizes
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[parts.indices.to_numpy(zero_copy_only=False).astype(np.int64)]
        sizes = self.sizes[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.ids[np.repeat(starts[at] - before[:-1], sizes) + np.arange(before[-1])]
        ends = before[np.searchsorted(cuts, offsets)]
        return np.insert(flat, ends[1:], np.uint32(self.end_id)), ends + np.arange(len(ends))


def encoder(definition: str, end_id: int) -> Encoder:
    """The worker process's encoder for a tokenizer, with the pieces that earlier tasks met.

    Spark ships this package's functions by value, so their own globals end with a task; the
    tokenizer library stays loaded and holds the encoders.
    """
    import tokenizers

    held = tokenizers.__dict__.setdefault("_encoders", {})
    key = (hash(definition), end_id)
    if key not in held:
        held[key] = Encoder(definition, end_id)
    return held[key]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
